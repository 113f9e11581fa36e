"""Find passages of documents that are benchmark items, also slightly edited ones.

A passage matches an item if at most a fifth of the item's words must be inserted, deleted or replaced
to turn one into the other.  Edit distance is hard to search for, Hamming distance is not, so:

1. An item with n words and k allowed edits keeps some run of at least ``(n - k) / (k + 1)`` words
   unchanged.  Only places where such a run of some item occurs are looked at, which loses nothing.  The run's place in
   its item says where an item-sized window would begin.
2. **Embedding.**  A random walk reads each window: at every step it writes down the current word, and a random bit
   that depends on step and word decides whether it moves on.  Two sequences with few edits fall back into
   step, so their walks differ in few places.
3. **Bit sampling.**  The words at a few random steps form a signature.  Repetitions, each with its own
   walk and steps, go on until a match with every allowed edit agrees with its item in one with probability ``RECALL``.
   Edits pull the walks further apart the longer an item is, so long items need more of them.
4. Windows that agree are verified by exact edit distance with free ends.

Words are compared in lower case.  Items under five words match exactly or not at all; NULL and empty texts never match.
The benchmark is searched one block of about ``BLOCK`` items at a time, so neither the driver nor a task ever holds more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklens.llm import fingerprints as fp
from linklens.llm.tables import stored

PERCENT = 80
LONGEST_RUN = 4
RECALL = 0.98
# Words at which walks are compared, and the least number of repetitions.
STEPS, REPETITIONS = 3, 48
# A repetition finds a fully edited match of n words with a probability of about this many words over n (simulated up to 400 words).
FOUND_OVER_LENGTH = 8
# Shorter items occur by chance, so they don't condemn a document.
MIN_WORDS_REMOVED = 5
BLOCK = 20_000
# Words and signatures worked on at once.
SIGNED = 1 << 20
MATCHES = "array<struct<item_id:long,start:int,words:int,distance:int>>"
_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("words", pa.int32()), ("distance", pa.int32())]))


def edits_allowed(n: int) -> int:
    return n * (100 - PERCENT) // 100


def repetitions(n: int) -> int:
    """How many signatures an item of n words gets."""
    return max(REPETITIONS, math.ceil(math.log(1 - RECALL) / math.log(1 - min(0.5, FOUND_OVER_LENGTH / n))))


@lru_cache(maxsize=256)
def _walk(n: int) -> np.ndarray:
    """Which steps (rows) of a walk over n words each repetition samples."""
    random, length = np.random.default_rng(n), max(STEPS, 3 * n // 2)
    sampled = np.zeros((length, repetitions(n)), bool)
    for r in range(sampled.shape[1]):
        sampled[random.choice(length, STEPS, replace=False), r] = True
    return sampled


def signatures(windows: np.ndarray, n: int) -> np.ndarray:
    """One signature per window (rows) and repetition for windows of n words; missing words at the end are zeros."""
    sampled = _walk(n)
    each = np.arange(sampled.shape[1], dtype=np.uint64)
    rows, coin = np.arange(len(windows))[:, None], each * np.uint64(8192) + np.uint64(1)
    windows = np.pad(windows, ((0, 0), (0, 1)))
    at = np.zeros((len(windows), len(each)), np.int64)
    out = np.broadcast_to(np.uint64(n << 20) + each, at.shape)
    for step, writes in enumerate(sampled):
        word = windows[rows, at]
        out = np.where(writes, fp.mixed(out * np.uint64(31) + word), out)
        moves = fp.mixed(word + coin + np.uint64(2 * step)) >> np.uint64(40) & np.uint64(1)
        at = np.minimum(at + moves.astype(np.int64), n)
    return out


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edits that turn ``item`` into some part of ``text``, and where that part ends."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.r_[i, row[:-1] + (text != word)])
        row = np.minimum.accumulate(new - place) + place
    return int(row.min()), int(row.argmin())


@dataclass
class ItemIndex:
    """Runs and signatures of a block of items."""

    ids: list[int]
    codes: list[np.ndarray]
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]  # by length: keys, items, places, filter
    signatures: np.ndarray
    owners: np.ndarray


def _runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word fingerprints of runs of texts, whatever their case: first row, words, each text's first word."""
    for row, data, offsets in fp.slices(pc.utf8_lower(texts)):
        yield row, *fp.words(data, offsets)


def index_items(ids: list[int], texts: list[str], min_words: int = 1) -> ItemIndex:
    found = []
    for row, codes, first in _runs(pa.array(texts, pa.string())):
        found += [(ids[row + k], codes[a:b]) for k, (a, b) in enumerate(zip(first, first[1:])) if b - a >= min_words]
    lists: dict[int, list] = {}
    marks, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for k, (_, codes) in enumerate(found):
        n, edits = len(codes), edits_allowed(len(codes))
        run = min(LONGEST_RUN, -(-(n - edits) // (edits + 1)))
        keys = fp.windows(codes, run)
        lists.setdefault(run, []).append((keys, np.full(len(keys), k), np.arange(len(keys))))
        marks.append(signatures(codes[None, :], n)[0])
        owners.append(np.full(len(marks[-1]), k))
    runs = {}
    for run, parts in lists.items():
        keys, items, places = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << 20, bool)
        seen[keys >> np.uint64(44)] = True
        runs[run] = (keys[order], items[order], places[order], seen)
    marks, owners = np.concatenate(marks), np.concatenate(owners)
    order = np.argsort(marks, kind="stable")
    return ItemIndex([i for i, _ in found], [c for _, c in found], runs, marks[order], owners[order])


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of many half-open ranges, and which range each comes from."""
    sizes = last - first
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


def _windows(codes: np.ndarray, first: np.ndarray, index: ItemIndex, sizes: np.ndarray) -> np.ndarray:
    """Item-sized windows around shared runs: start, words, text."""
    windows = [np.zeros((3, 0), np.int64)]
    for run, (keys, items, places, seen) in index.runs.items():
        rolling = fp.windows(codes, run)
        at = np.flatnonzero(seen[rolling >> np.uint64(44)])
        entry, hit = _ranges(np.searchsorted(keys, rolling[at]), np.searchsorted(keys, rolling[at], "right"))
        text = np.searchsorted(first, at[hit], "right") - 1
        windows.append(np.stack([np.maximum(at[hit] - places[entry], first[text]), sizes[items[entry]], text]))
    return np.unique(np.concatenate(windows, axis=1), axis=1)


def find_items(texts: pa.Array, index: ItemIndex) -> dict[tuple[int, int], tuple[int, int, int]]:
    """(row, item) -> (edits, first word, words) of the best match."""
    sizes = np.array([len(c) for c in index.codes], np.int64)
    out: dict[tuple[int, int], tuple[int, int, int]] = {}
    for row, codes, first in _runs(texts):
        start, words, text = _windows(codes, first, index, sizes)
        for n in np.unique(words).tolist():
            chosen = np.flatnonzero(words == n)
            some = max(1, SIGNED // (n + repetitions(n)))
            for at in range(0, len(chosen), some):
                part = chosen[at : at + some]
                _match(out, row, codes, first, index, n, start[part], text[part])
    return out


def _match(out: dict, row: int, codes: np.ndarray, first: np.ndarray, index: ItemIndex, n: int, starts: np.ndarray, text: np.ndarray) -> None:
    """Add the matches of some windows of n words to ``out`` where they are better than what is there."""
    places = starts[:, None] + np.arange(n)
    inside = places < first[text + 1][:, None]
    marks = signatures(np.where(inside, codes[np.minimum(places, len(codes) - 1)], np.uint64(0)), n)
    each, k = marks.shape[1], edits_allowed(n)
    marks = marks.ravel()
    entry, mark = _ranges(np.searchsorted(index.signatures, marks), np.searchsorted(index.signatures, marks, "right"))
    for window, item in np.unique(np.stack([mark // each, index.owners[entry]]), axis=1).T:
        owner = int(text[window])
        begin = max(int(first[owner]), int(starts[window]) - k)
        edits, end = best_match(index.codes[item], codes[begin : min(int(first[owner + 1]), int(starts[window]) + n + k)])
        if edits <= k and edits < out.get((row + owner, int(item)), (n,))[0]:
            out[row + owner, int(item)] = (edits, begin - int(first[owner]) + max(end - n, 0), min(n, end))


def item_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", min_words: int = 1, block: int = BLOCK) -> Iterator[tuple[ItemIndex, bool]]:
    """The benchmark as indexes of at most about ``block`` items, one at a time, and whether it is the only one."""
    items = benchmark.select(F.col(item_id).cast("long").alias("i"), F.col(text).alias("t")).where(F.col("t").isNotNull())
    n = max(1, -(-items.count() // max(1, block * 3 // 4)))
    for b in range(n):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(n)) == b).orderBy("i", "t").toArrow()
        yield index_items(rows["i"].to_pylist(), rows["t"].to_pylist(), min_words), n == 1


def block_matches(text: Column, index: ItemIndex) -> Column:
    """All items of a block that a text contains, each at its best place."""

    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for (row, item), (edits, start, words) in sorted(find_items(texts, index).items()):
            rows[row].append({"item_id": index.ids[item], "start": start, "words": words, "distance": edits})
        return pa.array(rows, _MATCHES)

    return find(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """``(doc_id, item_id, start, words, distance)`` for every item that a document contains; places count words."""
    parts = []
    for index, alone in item_blocks(benchmark, block=block):
        found = docs.select(F.col(doc_id).alias("doc_id"), F.inline(block_matches(F.col(text), index)))
        parts.append(found if alone else stored(found, "leaks"))
    return reduce(DataFrame.unionByName, parts)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", min_words: int = MIN_WORDS_REMOVED, block: int = BLOCK) -> DataFrame:
    """The documents that contain no benchmark item of ``min_words`` or more, with all their columns."""
    for index, alone in item_blocks(benchmark, min_words=min_words, block=block):
        docs = docs.where(F.size(block_matches(F.col(text), index)) == 0)
        docs = docs if alone else stored(docs, "clean")
    return docs
