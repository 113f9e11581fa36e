"""Audit how five text filters interact, over every order in which they can be applied.

Four filters judge a text by itself.  The fifth drops a text that a document with a smaller id has too,
anywhere in the table.  Those repeats are found by radix tries:

1. **Adaptive prefixes.**  A text's cell is the shortest of its prefixes of set lengths that no more than a task's share
   of all bytes begins with, so texts under a common header are told apart further down.
2. Every task drops the repeats that it sees itself.  A text that a third of all rows hold then reaches the next step
   once per task (more often only where ids descend).
3. Texts are range-partitioned by cell and inserted whole into a compressed trie per cell.  A terminal holds the smallest
   id of its text; a traversal reports who is left there, and everyone else is a repeat.

What each document fails is a mask of five bits.  Masks are counted per part, and every figure of the
report follows from these counts: how a filter order acts depends only on which filters came before.

NULL and empty texts are the same text, without words.  A NULL id is no smaller than any other, so such rows are
neither repeats nor make others repeats; rows with equal ids don't make each other repeats.  NULL parts count as ``''``.
An empty table gives an empty report.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklens.llm.tables import stored, text_slices

FILTERS = "ABCDE"
MIN_WORDS = 200
REPEATED = 1 << FILTERS.index("E")
PREFIX_LENGTHS = [4, 16, 64, 256, 1024, 4096, 16384]
# Texts held by one task: bytes between two clean-ups, and bytes of a range partition.
HELD_BYTES = 16 << 20
PARTITION_BYTES = 32 << 20

_CAPITALS = bytes(range(65, 91))
_CONTINUATIONS = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"
ROWS = "doc_id long, part string, mask int, text string, cell string"


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text fails: too short, too repetitive, too many capitals, markup symbols."""
    words = text.split()  # bytes are split at ASCII white space only
    shouted = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATIONS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * shouted > 2 * characters) << 2
        | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3
    )


def with_cells(docs: DataFrame, partitions: int, total: int) -> DataFrame:
    """Add ``cell``, the shortest prefix of ``text`` under which at most a partition's share of all bytes lies."""
    prefixes = [F.substring("text", 1, n) for n in PREFIX_LENGTHS]
    levels = F.array(*[
        F.when(F.length("text") >= n, F.struct(F.lit(i).alias("level"), F.xxhash64(p).alias("prefix"))) for i, (n, p) in enumerate(zip(PREFIX_LENGTHS, prefixes))
    ])
    sizes = docs.select(F.octet_length("text").cast("long").alias("size"), F.inline(F.array_compact(levels)))
    crowded = sizes.groupBy("level", "prefix").agg(F.sum("size").alias("size")).where(F.col("size") > total // partitions)
    known: dict[int, list[int]] = {}
    for row in crowded.select("level", "prefix").collect():  # at most one per level and partition
        known.setdefault(row.level, []).append(row.prefix)
    cell = F.col("text")
    for i, prefix in reversed(list(enumerate(prefixes))):
        cell = F.when(F.xxhash64(prefix).isin(known[i]), cell).otherwise(prefix) if i in known else prefix
    return docs.withColumn("cell", cell)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(names), kinds)], names)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of all rows; the text goes along only where it may be the first of its kind."""
    least: dict[bytes, int] = {}
    asked: set[bytes] = set()
    held = 0
    for part in text_slices(batches, 2):
        rows = []
        texts = part.column(2).cast(pa.binary()).to_pylist()
        for doc_id, source, text, value, cell in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), texts, part.column(2), part.column(3)):
            mask = failed_filters(text)
            first = least.get(text)
            if doc_id is None or (first is not None and first < doc_id):
                rows.append((doc_id, source, mask | (0 if doc_id is None else REPEATED), None, None))
                asked.add(text)
                continue
            if first is None:
                held += len(text)
            least[text] = doc_id
            rows.append((doc_id, source, mask, value.as_py(), cell.as_py()))
        yield _batch(rows, ["doc_id", "part", "mask", "text", "cell"], [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.string()])
        if held > HELD_BYTES:  # keep the texts that did repeat, unless even they are too many
            least = {t: i for t, i in least.items() if t in asked}
            held = sum(map(len, least))
            if held > HELD_BYTES // 2:
                least, held = {}, 0
            asked = set()


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Whole texts in a compressed trie; each terminal holds the smallest id of its text and who has it."""

    def __init__(self):
        self.root: dict = {}  # first byte of an edge -> [edge, node]; None -> terminal (id, payloads)

    def _node(self, text: bytes) -> dict:
        node, at = self.root, 0
        while at < len(text):
            branch = node.get(text[at])
            if branch is None:
                branch = node[text[at]] = [text[at:], {}]
            edge, below = branch
            if not text.startswith(edge, at):
                n = _shared(edge, text[at : at + len(edge)])
                below = {edge[n]: [edge[n:], below]}
                branch[:] = edge[:n], below
                edge = edge[:n]
            node, at = below, at + len(edge)
        return node

    def insert(self, text: bytes, key: int, payload) -> list:
        """Add one owner of ``text``; returns the (id, payload) pairs that are now known to be repeats."""
        node = self._node(text)
        first, owners = node.get(None, (key, []))
        if key > first:
            return [(key, payload)]
        if key < first:
            node[None] = key, [payload]
            return [(first, p) for p in owners]
        node[None] = key, [*owners, payload]
        return []

    def firsts(self) -> Iterator[tuple]:
        """(id, payload) of the first owners of every text."""
        waiting = [self.root]
        while waiting:
            for byte, branch in waiting.pop().items():
                if byte is None:
                    yield from ((branch[0], payload) for payload in branch[1])
                else:
                    waiting.append(branch[1])


def _flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of rows that come cell by cell, repeats flagged."""
    trie, current = RadixTrie(), None
    out = lambda rows: _batch(rows, ["doc_id", "part", "mask"], [pa.int64(), pa.string(), pa.int32()])
    for part in text_slices(batches, 3):
        rows = []
        for doc_id, source, mask, text, cell in zip(*(c.to_pylist() for c in part.columns)):
            if cell != current:
                rows += [(i, *p) for i, p in trie.firsts()]
                trie, current = RadixTrie(), cell
            rows += [(i, s, m | REPEATED) for i, (s, m) in trie.insert(text.encode(), doc_id, (source, mask))]
        yield out(rows)
    yield out([(i, *p) for i, p in trie.firsts()])


def filter_masks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``(doc_id, part, mask)``: which filters every document fails, one bit each from A (1) to E (16)."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PARTITION_BYTES))
    judged = stored(with_cells(rows, partitions, total).mapInArrow(_judge, ROWS), "filter-masks")
    open_rows = judged.where("text IS NOT NULL").repartitionByRange(partitions, "cell").sortWithinPartitions("cell")
    return judged.where("text IS NULL").select("doc_id", "part", "mask").unionByName(open_rows.mapInArrow(_flag, "doc_id long, part string, mask int"))


def audit_filters(masks: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The report: one row per part, filter order and step.

    Per step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (it would remove them, but an earlier one did) and ``unique_fails``
    (only this filter removes them); labelled good and toxic documents among the removed; and the filter's removals
    summed over all orders (``shapley``).  Documents without a label count as neither good nor toxic.
    """
    known = labels.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counts = masks.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    everyone = (1 << len(FILTERS)) - 1
    steps = [(before, 1 << f) for before in range(everyone + 1) for f in range(len(FILTERS)) if not before >> f & 1]
    # how many orders apply exactly the filters ``before`` ahead of this one
    orders = {before: factorial(before.bit_count()) * factorial(len(FILTERS) - 1 - before.bit_count()) for before, _ in steps}
    cases = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter"), F.lit(orders[b]).alias("orders")) for b, f in steps])
    fails, gone = F.col("mask").bitwiseAND(F.col("filter")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    total = lambda column, condition: F.sum(F.when(condition, F.col(column)).otherwise(0))
    effects = counts.select("*", F.inline(cases)).groupBy("part", "before", "filter", "orders").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"), total("n", fails & gone).alias("redundant"),
        total("n", F.col("mask") == F.col("filter")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"),
    )
    shapley = effects.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    listed = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            listed.append((before, bit, "".join(order), step))
            before |= bit
    listed = masks.sparkSession.createDataFrame(listed, "before int, filter int, filter_order string, step int")
    report = effects.join(F.broadcast(listed), ["before", "filter"]).join(shapley, ["part", "filter"])
    return report.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
