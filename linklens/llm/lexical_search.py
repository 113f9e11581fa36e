"""Rank all documents for every query text by weighted shared terms, exactly, with two trees.

A document's score is a sum over a query's terms: the term's weight (how rare it is among the documents) times its impact in
the document (how often it occurs, against the document's length).  All of it is integer arithmetic, so the ranking does not
depend on the order of additions.

* **Item tree.**  Queries that share rare terms lie next to each other.  Every node holds the greatest weight of each term below it.
* **Document tree.**  The documents that a task reads are ordered by their rarest term and halved again and again.  Every node
  holds the greatest impact of each term below it.
* **Search.**  The sum of products of two nodes is a bound on every score between their members.  Where it is below the weakest
  kth score that any item below has reached so far, no pair below can matter and the whole batch is skipped.  Other pairs are split
  until single documents meet single items.

Queries are taken in blocks of bounded size, each block against all documents; a task reports its best documents, and the
best of those are the result.

Texts that are NULL or without terms match nothing, neither as documents nor as queries.  Every query row is ranked by itself, repeated
ids and texts included.  Equal scores rank by ascending document id, NULL ids last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linklens.llm.tables import stored, text_slices

BEST = 10
# Terms (with repeats between items) that a block of queries holds, unless a single item has more.
BLOCK_TERMS = 1 << 17
ITEM_FANOUT, DOC_FANOUT = 8, 4
NO_ID = (1 << 63) - 1

# ASCII letters in lower case, digits and all bytes of other characters belong to terms; the rest separates them.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_TERM_BYTES).split()


class Level:
    """Nodes of the item tree at one height: sparse rows of term weights."""

    def __init__(self, rows: list[dict[int, int]]):
        self.starts = np.cumsum([0, *map(len, rows)])
        self.terms = np.array([t for r in rows for t in r], np.int64)
        self.weights = np.array([w for r in rows for w in r.values()], np.int64)

    def bounds(self, nodes: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Sum of weight times impact for some nodes; every node has a term."""
        sizes = self.starts[nodes + 1] - self.starts[nodes]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[nodes] - begins, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(self.weights[at] * impacts[self.terms[at]], begins)


class ItemTree:
    """Levels from single items (0) up to one root, over items given as ``{term: weight}``."""

    def __init__(self, items: list[dict[int, int]]):
        shared = Counter(t for item in items for t in item)
        rarest = [max(((w, t) for t, w in item.items() if shared[t] > 1), default=(0, 0)) for item in items]
        self.order = sorted(range(len(items)), key=lambda i: rarest[i], reverse=True)
        rows = [items[i] for i in self.order]
        self.levels = [Level(rows)]
        while len(rows) > 1:
            groups = [rows[i : i + ITEM_FANOUT] for i in range(0, len(rows), ITEM_FANOUT)]
            rows = []
            for group in groups:
                most: dict[int, int] = {}
                for row in group:
                    most.update((t, w) for t, w in row.items() if w > most.get(t, -1))
                rows.append(most)
            self.levels.append(Level(rows))

    def weakest(self, kth: np.ndarray) -> list[np.ndarray]:
        """Per level, the weakest kth score below every node."""
        out = [kth]
        for _ in self.levels[1:]:
            out.append(np.minimum.reduceat(out[-1], np.arange(0, len(out[-1]), ITEM_FANOUT)))
        return out


class Search:
    """The best documents of every item among those seen so far."""

    def __init__(self, tree: ItemTree, n_terms: int, best: int = BEST):
        self.tree, self.best = tree, best
        self.kth = np.ones(len(tree.order), np.int64)  # scores of 0 never count
        self.found: list[list[tuple[int, int]]] = [[] for _ in tree.order]
        self.impacts = np.zeros(n_terms, np.int64)
        self.scored = 0

    def add(self, docs: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        """Search documents given as (id, terms, impacts), each with a term."""
        self.docs = docs
        self.weakest = self.tree.weakest(self.kth)
        top = len(self.tree.levels) - 1
        if docs:
            self._meet(0, len(docs), top, np.zeros(1, np.int64))

    def _meet(self, first: int, end: int, level: int, nodes: np.ndarray) -> None:
        """Pairs below the documents ``first..end`` and some item nodes of one level."""
        if end - first == 1:
            _, at, values = self.docs[first]
            self.impacts[at] = values
        else:
            at = np.concatenate([d[1] for d in self.docs[first:end]])
            np.maximum.at(self.impacts, at, np.concatenate([d[2] for d in self.docs[first:end]]))
        while True:
            bounds = self.tree.levels[level].bounds(nodes, self.impacts)
            alive = bounds >= self.weakest[level][nodes]
            nodes, bounds = nodes[alive], bounds[alive]
            if not level or not len(nodes):
                break
            level -= 1
            below = (nodes[:, None] * ITEM_FANOUT + np.arange(ITEM_FANOUT)).ravel()
            nodes = below[below < len(self.weakest[level])]
            if end - first > 1:
                break
        self.impacts[at] = 0
        if not len(nodes):
            return
        if end - first > 1:
            step = -(-(end - first) // DOC_FANOUT)
            for start in range(first, end, step):
                self._meet(start, min(start + step, end), level, nodes)
        else:
            self._keep(self.docs[first][0], nodes.tolist(), bounds.tolist())

    def _keep(self, doc_id: int, items: list[int], scores: list[int]) -> None:
        self.scored += len(items)
        for item, score in zip(items, scores):
            heap, entry = self.found[item], (score, -doc_id)
            if len(heap) < self.best:
                heappush(heap, entry)
            elif entry > heap[0]:
                heapreplace(heap, entry)
            if len(heap) == self.best:
                self.kth[item] = self.weakest[0][item] = heap[0][0]

    def results(self) -> Iterator[tuple[int, int, int]]:
        for place, heap in enumerate(self.found):
            yield from ((self.tree.order[place], -doc, score) for score, doc in heap)


def _blocks(items: DataFrame, block_terms: int) -> Iterator[list[tuple[int, set[bytes]]]]:
    """Queries with their terms, a bounded number at a time."""
    block, held = [], 0
    for row, text in items.where("text IS NOT NULL").toLocalIterator():
        if words := set(terms(text)):
            if block and held + len(words) > block_terms:
                yield block
                block, held = [], 0
            block.append((row, words))
            held += len(words)
    if block:
        yield block


def _frequencies(texts: DataFrame, vocabulary) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and how many documents hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        held, documents, length = np.zeros(len(known), np.int64), 0, 0
        for part in text_slices(batches, 0):
            for text in part.column(0).to_pylist():
                words = terms(text)
                documents += bool(words)
                length += len(words)
                held[[known[w] for w in known.keys() & set(words)]] += 1
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.r_[-2, -1, at]), pa.array(np.r_[documents, length, held[at]])], ["term", "n"])

    rows = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in rows.collect()}  # as many as the block has terms
    return found.pop(-2, 0), found.pop(-1, 0), found


def _search_block(texts: DataFrame, block: list[tuple[int, set[bytes]]], best: int) -> DataFrame | None:
    """``(row, doc_id, score)``: every task's best documents for the queries of a block."""
    context = texts.sparkSession.sparkContext
    numbers = {w: i for i, w in enumerate(sorted(set().union(*(words for _, words in block))))}
    vocabulary = context.broadcast(numbers)  # BLOCK_TERMS at most, or one item's terms
    documents, length, held = _frequencies(texts, vocabulary)
    if not length:
        return None
    weights = {i: math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in numbers.values()}
    tree = context.broadcast(ItemTree([{numbers[w]: weights[numbers[w]] for w in sorted(words)} for _, words in block]))
    rows = [row for row, _ in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        weight = np.array([weights[i] for i in range(len(known))], np.int64)
        state = Search(tree.value, len(known), best)
        for part in text_slices(batches, 1):
            docs = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = terms(text)
                size = 8 * (10 + 90 * len(words) * documents // length)
                times = Counter(words)
                if found := known.keys() & times.keys():
                    at = np.array([known[w] for w in found], np.int64)
                    tf = np.array([times[w] for w in found], np.int64)
                    rarest = at[np.argmax(weight[at])]
                    docs.append((int(rarest), NO_ID if doc_id is None else doc_id, at, 1_000_000_000 * tf // (1000 * tf + size)))
            docs.sort(key=lambda d: d[:2])
            state.add([d[1:] for d in docs])
        found = [(rows[i], None if doc == NO_ID else doc, score) for i, doc, score in state.results()]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["row", "doc_id", "score"])

    return texts.select("doc_id", "text").mapInArrow(search, "row long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", best: int = BEST, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents of every item with a score above 0."""
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    queries = stored(items.select(F.monotonically_increasing_id().alias("row"), F.col(item_id).alias("item_id"), F.col(text).alias("text")), "queries")
    found = (_search_block(texts, block, best) for block in _blocks(queries.select("row", "text"), block_terms))
    parts = [stored(part, "ranked") for part in found if part is not None]
    if not parts:
        return queries.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    top = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(queries.select("row", "item_id"), "row").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
