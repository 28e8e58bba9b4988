"""Plain single-machine versions of the corpus operators, to compare results with."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

SPACE = "\t\n\v\f\r "


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, n=3):
    w = words(small(text))
    shingles = [" ".join(w[i:i + n]) for i in range(len(w) - n + 1)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fingerprints, max_bits=2):
    """Smallest id of each id's group, by comparing all pairs."""
    group = {i: i for i in fingerprints}
    ids = sorted(fingerprints)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def line_drops(texts, min_docs=10):
    """For each text: lines, dropped lines, kept text."""
    keys = [[small(line.strip(SPACE)) for line in (t or "").split("\n")] for t in texts]
    docs = Counter(k for doc in keys for k in set(doc) if k)
    out = []
    for text, doc in zip(texts, keys):
        lines = (text or "").split("\n")
        kept = [line for line, k in zip(lines, doc) if docs[k] < min_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def benchmark_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text))


def benchmark_hits(texts, items, window=13):
    """For each text: words, words inside item windows, sorted ids of the items."""
    windows = defaultdict(set)
    for item, text in items:
        w = benchmark_words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for text in texts:
        w, hit, found = benchmark_words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out.append((len(w), len(hit), sorted(found)))
    return out


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
