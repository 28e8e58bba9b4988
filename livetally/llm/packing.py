"""Packing of tokenized documents into training sequences of a fixed length.

Documents are turned into tokens once and written down. What is packed are only their lengths:
blocks of a bounded number of pieces go to one task each, which fills sequences by best-fit
decreasing. Dual feasible functions give a lower bound on the number of sequences that a block
needs. If a block reaches it, its packing is the best there is. Blocks with a gap exchange the
pieces of their unfilled sequences and are packed anew, as long as that saves sequences.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.rows import written
from livetally.session import new_scratch_dir

CAPACITY = 2048
END_OF_TEXT = "<|endoftext|>"
# The id written after every document.
SEPARATOR = 0
# Pieces packed together; a block takes a few tens of MB.
BLOCK_PIECES = 1 << 18
MAX_EXCHANGES = 8
BATCH_TOKENS = 1 << 20

# How byte-level BPE cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def _cuts(length: int, capacity: int) -> range:
    """Where the pieces of a document end: all but the first are full."""
    return range((length - 1) % capacity + 1, length + 1, capacity)


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of all documents, in pieces of at most ``capacity``.

    ``ranks_path`` names a file of byte-level BPE ranks that the driver can read; it goes to the
    tasks as it is (under 1 MB). A document is its token ids and the id 0. Returned: ``item`` (a
    number of its own for each piece), ``doc_id``, ``piece`` from 0, ``start`` in the document,
    ``length`` and ``ids`` (unsigned 32-bit, little-endian). A null or empty text has only the id 0.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            rows, numbers, starts, ids, size = [], [], [], [], 0
            for row, text in enumerate(batch.column("text")):
                tokens = encoding.encode(text.as_py() or "", allowed_special="all")
                tokens = np.array([*tokens, SEPARATOR], dtype="<u4")
                start = 0
                for number, end in enumerate(_cuts(len(tokens), capacity)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    ids.append(tokens[start:end].tobytes())
                    start = end
                size += len(tokens)
                if size >= BATCH_TOKENS:
                    yield _pieces(batch, rows, numbers, starts, ids)
                    rows, numbers, starts, ids, size = [], [], [], [], 0
            yield _pieces(batch, rows, numbers, starts, ids)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")
    return written(found.select(F.monotonically_increasing_id().alias("item"), "*"), new_scratch_dir(docs.sparkSession, "token-pieces"))


def _pieces(batch: pa.RecordBatch, rows: list, numbers: list, starts: list, ids: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
         pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])


def fewest_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A lower bound on the number of sequences that pieces of these lengths need.

    The best of two families of dual feasible functions. The first, for each threshold, counts a
    piece as a whole sequence if only pieces below the threshold fit beside it, and leaves those
    out. The second, for each k, rounds a piece down to k-ths of a sequence by how many times it
    fits k + 1 times over.
    """
    pieces = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, volume = np.append(0, np.cumsum(pieces)), np.append(0, np.cumsum(pieces * size))
    least = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - least + 1]
    found = large * capacity + volume[capacity - least + 1] - volume[least]
    best = -(-int(found.max()) // capacity)
    for k in range(1, 64):
        times = (k + 1) * size
        parts = np.where(times % capacity == 0, k * size, times // capacity * capacity)
        best = max(best, -(-int(pieces @ parts) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and offset of each piece; longest first, each where the least room stays."""
    sequence, offset = np.empty((2, len(lengths)), dtype=np.int64)
    # Sequences by free room, and a number whose bit r is set if some sequence has room r.
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        sequence[at], offset[at] = chosen, capacity - room
        left = room - length
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset


def _pack_blocks(pieces: DataFrame, n_pieces: int, capacity: int, exchange: int) -> DataFrame:
    """``item``, ``length``, ``sequence_id``, ``offset`` and ``open``: in an unfilled sequence of a block with a gap."""
    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("item", ignore_index=True)
        lengths = block["length"].to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths)
        gap = len(filled) > fewest_sequences(lengths, capacity)
        # A sequence is named after its first piece, so names don't clash between blocks.
        name = block.groupby(sequence)["item"].transform("min")
        return pd.DataFrame({"item": block["item"], "length": lengths, "sequence_id": name, "offset": offset,
                             "open": gap & (filled[sequence] < capacity)})

    blocks = -(-n_pieces // BLOCK_PIECES)
    block = F.pmod(F.xxhash64("item", F.lit(exchange)), F.lit(max(1, blocks)))
    return pieces.select("item", "length").groupBy(block.alias("block")).applyInPandas(
        pack, "item long, length long, sequence_id long, offset long, open boolean")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` for each row of ``pieces``, which has ``item`` and ``length``.

    Lengths are from 1 to ``capacity``. Offsets in a sequence follow each other without gaps.
    """
    folder = new_scratch_dir(pieces.sparkSession, "packing")
    full = F.col("length") == capacity
    placed = pieces.where(full).select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(~full)
    packed = written(_pack_blocks(short, short.count(), capacity, 0), f"{folder}/exchange-0")
    for exchange in range(1, MAX_EXCHANGES + 1):
        waiting = packed.where("open")
        n_pieces, before = waiting.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        if not n_pieces:
            break
        again = written(_pack_blocks(waiting, n_pieces, capacity, exchange), f"{folder}/exchange-{exchange}")
        if again.where("offset = 0").count() >= before:
            break
        placed = placed.unionByName(packed.where("not open").select("item", "sequence_id", "offset"))
        packed = again
    return placed.unionByName(packed.select("item", "sequence_id", "offset"))


def packed_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``token_pieces`` with the ``sequence_id`` and ``offset`` where each is placed.

    Repeated rows are packed one by one. Columns of ``docs`` other than ``doc_id`` and ``text`` aren't read.
    """
    pieces = token_pieces(docs, ranks_path, capacity)
    return pieces.join(place_pieces(pieces, capacity), "item")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of each sequence, ready for training, from the pieces of ``packed_pieces``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit("").cast("binary"), lambda out, part: F.concat(out, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
