"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Anchors are compared with all rows, but not every pair is scored. The anchors of a block and
the zero vector are joined by a minimum spanning tree. A row's score with an anchor differs from its score with the
anchor's parent by at most the length of the edge times the row's norm. So bounds are handed
down the tree, and a row is scored only if its bounds overlap a window of wanted scores. Windows
narrow as better rows are found, and a scored row restarts the bounds of the anchors below.

Each task keeps the few best rows per window, so little is shuffled. Anchors go to the tasks in
blocks of a bounded number; each block reads the table twice, for positives and for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livetally.llm.rows import written
from livetally.session import new_scratch_dir

POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these percentages of the positive's.
WINDOW_PERCENT = (30, 90)
# Vector components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
BLOCK_ANCHORS = 2048
CHUNK_ROWS = 4096

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class AnchorTree:
    """Anchors, each after its parent; -1 stands for the zero vector, whose scores are all 0."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def _vectors(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A matrix of scaled vectors, and which rows hold one with finite components only.

    Vectors shorter than ``width`` are filled up with zeros, longer ones are cut: what an anchor
    doesn't have adds nothing to a score.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    width = int(lengths.max(initial=0)) if width is None else width
    usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[np.repeat(np.arange(len(lengths)), lengths)[~np.isfinite(values)]] = False
    if (lengths == width).all():
        out = values.reshape(len(lengths), width)
    else:
        out = np.zeros((len(lengths), width))
        inside = np.arange(width) < lengths[:, None]
        out[inside] = values[(starts[:, None] + np.arange(width))[inside]]
    return np.floor(SCALE * np.where(usable[:, None], out, 0)), usable


def span_anchors(anchors: pa.Table) -> AnchorTree:
    """The minimum spanning tree of the zero vector and all ``anchors`` (``id``, ``label``, ``embedding``)."""
    anchors = anchors.combine_chunks()
    ids, labels = (anchors[c].to_numpy().astype(np.int64) for c in ("id", "label"))
    vectors = _vectors(anchors["embedding"].combine_chunks())[0] if len(ids) else np.zeros((0, 0))
    squares = (vectors ** 2).sum(axis=1)
    order, parents, edges = [], [], []
    distance, nearest, waiting = squares.copy(), np.full(len(ids), -1), np.ones(len(ids), dtype=bool)
    for place in range(len(ids)):
        at = int(np.argmin(np.where(waiting, distance, np.inf)))
        order.append(at)
        parents.append(nearest[at])
        edges.append(np.sqrt(max(0.0, distance[at])))
        waiting[at] = False
        new = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = waiting & (new < distance)
        distance[closer], nearest[closer] = new[closer], place
    order = np.array(order, dtype=np.int64)
    return AnchorTree(ids[order], labels[order], vectors[order], np.array(parents, dtype=np.int64), np.array(edges))


class WindowSearch:
    """The best ``k`` rows for each anchor and window of scores, over all rows given to ``add``."""

    def __init__(self, tree: AnchorTree, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.tree, self.low, self.high, self.k, self.same_label = tree, low.astype(float), high.astype(float), k, same_label
        nothing = np.empty(0), np.empty(0, dtype=np.int64)
        self.best = [[nothing] * low.shape[1] for _ in tree.ids]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tree = self.tree
        norms = np.sqrt((vectors ** 2).sum(axis=1))
        least, most = np.empty((2, len(tree.ids), len(ids)))
        for a, parent in enumerate(tree.parents):
            # a little more than the exact bound, for rounding
            reach = tree.edges[a] * norms * (1 + 1e-9) + 1
            least[a], most[a] = (least[parent] - reach, most[parent] + reach) if parent >= 0 else (-reach, reach)
            wanted = ((labels == tree.labels[a]) == self.same_label) & (ids != tree.ids[a])
            near = np.flatnonzero(wanted & self._meets(a, least[a], most[a]).any(axis=0))
            scores = vectors[near] @ tree.vectors[a]
            least[a, near] = most[a, near] = scores
            hits = self._meets(a, scores, scores)
            for w in np.flatnonzero(hits.any(axis=1)):
                self._keep(a, w, scores[hits[w]], ids[near[hits[w]]])

    def _meets(self, a: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return (most >= self.low[a][:, None]) & (least <= self.high[a][:, None])

    def _keep(self, a: int, w: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.best[a][w][0], scores), np.append(self.best[a][w][1], ids)
        first = np.lexsort((ids, -scores))[:self.k]
        self.best[a][w] = scores[first], ids[first]
        if len(first) == self.k:
            self.low[a, w] = scores[first[-1]]

    def found(self) -> pa.RecordBatch:
        sizes = np.array([[len(s) for s, _ in windows] for windows in self.best], dtype=np.int64).reshape(self.low.shape)
        anchor, window = (np.repeat(x.ravel(), sizes.ravel()) for x in np.indices(self.low.shape))
        kept = [pair for windows in self.best for pair in windows if len(pair[0])]
        scores, ids = (np.concatenate([pair[i] for pair in kept]) if kept else np.empty(0) for i in (0, 1))
        return pa.RecordBatch.from_pydict({"anchor": anchor.astype(np.int32), "window": window.astype(np.int32),
                                           "id": ids.astype(np.int64), "score": scores.astype(np.int64)})


def _best_rows(vectors: DataFrame, tree: AnchorTree, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """``anchor`` and ``window`` (numbers in the tree and in ``low``), ``id``, ``score`` and ``rank`` from 1 to ``k``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = WindowSearch(tree, low, high, k, same_label)
        for batch in batches:
            for at in range(0, len(batch), CHUNK_ROWS):
                rows = batch.slice(at, CHUNK_ROWS)
                matrix, usable = _vectors(rows.column("embedding"), tree.vectors.shape[1])
                usable &= rows.column("id").is_valid().to_numpy(zero_copy_only=False) & rows.column("label").is_valid().to_numpy(zero_copy_only=False)
                ids, labels = (rows.column(c).fill_null(0).to_numpy()[usable] for c in ("id", "label"))
                best.add(ids, labels, matrix[usable])
        yield best.found()

    found = vectors.mapInArrow(search, "anchor int, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchor: str) -> DataFrame:
    """Hard negatives for each anchor and positive, as rows of ``RESULT``.

    ``vectors`` has ``id``, ``label`` and ``embedding`` (numbers), and a boolean column named by
    ``anchor``. Rows without an id or label, or whose vector is null or has a null or non-finite
    component, take no part. An anchor's positives are the ``POSITIVES`` best other rows of its
    label. Negatives are the ``NEGATIVES`` best rows of other labels whose score lies in the
    positive's window. Ties go to the smaller id. Repeated rows count one by one, except that
    anchors with the same id count once. Missing components of shorter vectors count as 0.
    Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    folder = new_scratch_dir(spark, "hard-negatives")
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding")
    usable = "id is not null and label is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
    chosen = written(vectors.where(F.col(anchor)).select(*rows.columns).where(usable).groupBy("id").agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row")).select("id", "row.*"), f"{folder}/anchors")
    blocks = max(1, -(-chosen.count() // BLOCK_ANCHORS))
    for block in range(blocks):
        tree = span_anchors(chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow())
        _mine_block(rows, tree).write.mode("append").parquet(f"{folder}/negatives")
    return spark.read.schema(RESULT).parquet(f"{folder}/negatives")


def _mine_block(rows: DataFrame, tree: AnchorTree) -> DataFrame:
    everything = np.full((len(tree.ids), 1), np.inf)
    positives = _best_rows(rows, tree, -everything, everything, POSITIVES, same_label=True).toPandas()
    low, high = np.full((len(tree.ids), POSITIVES), np.inf), np.full((len(tree.ids), POSITIVES), -np.inf)
    place = positives["anchor"].to_numpy(), positives["rank"].to_numpy() - 1
    score = positives["score"].to_numpy()
    low[place], high[place] = -(-WINDOW_PERCENT[0] * score // 100), WINDOW_PERCENT[1] * score // 100
    # At most POSITIVES rows for each anchor of the block.
    pairs = rows.sparkSession.createDataFrame(pd.DataFrame({
        "anchor": place[0], "window": place[1], "anchor_id": tree.ids[place[0]], "positive_id": positives["id"], "positive_score": score}),
        "anchor int, window int, anchor_id long, positive_id long, positive_score long")
    negatives = _best_rows(rows, tree, low, high, NEGATIVES, same_label=False)
    return negatives.join(F.broadcast(pairs), ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
