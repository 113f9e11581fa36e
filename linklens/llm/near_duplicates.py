"""Join documents whose sets of word shingles are nearly equal (Jaccard similarity), exactly.

Two sets that similar share all but a few shingles, so they also share some of the first few in any order
that all sets follow.  Shingles of rare words come first in that order, those that many documents hold last:

* A rare shingle in a set's prefix is indexed by itself.
* Frequent shingles (of passages that many documents share) would put unlike documents together.  They are
  dealt into classes, the prefix is extended by as many shingles as there are classes, and pairs from one
  class are indexed: if only frequent shingles are shared, two of them are in one class.

Prefixes are a little longer than this needs, so similar sets share several keys, and a set that shares fewer with
all others together is left out.

Documents that meet under some key are gathered into blocks around the smallest fingerprint under that key.  Whole
sets are many times larger than what is needed to tell unlike ones apart, so they are compared in two steps:

1. **Parity sketches**, about a bit per shingle.  Two sets differ in at least as many shingles as their sketches differ
   in bits, so pairs that differ in too many bits are ruled out for certain.
2. **Exact overlap** within the components of the pairs that are left.  Every document is in one of them at most, so its
   shingles are sent once, whatever the number of blocks that it was in.

Both steps report each member's links as one edge to its part of the block, so the edges grow with the documents, not
with the pairs.  Large blocks are compared in parts of bounded size.
Components of the exact edges are the classes.  Equal sets are one item from the start.

Words are runs of anything but the six ASCII white-space characters, A-Z in lower case.  A text with fewer words than a
shingle has one shingle of all its words; NULL and empty texts have none and are linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linklens.llm import fingerprints as fp
from linklens.llm.chunked import packed, unpacked
from linklens.llm.tables import stored
from linklens.operators.graph import connected_components

# A shingle is frequent if at least so many documents hold it; tasks report those they see at least LOCAL times.
FREQUENT, LOCAL = 64, 8
FREQUENT_LIST = 1_000_000
BIN_BITS = 20
# Shingles of one class in a prefix, about; pairs within classes grow with it.
CLASS_SIZE = 4
# Shingles by which prefixes are longer than needed, so that similar sets share more than one key.
EXTRA = 5
# Documents and shingles compared in one go, by sketch and exactly.
SKETCH_DOCS, SKETCH_SHINGLES = 2048, 16_000_000
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1_000_000
# Bytes of a shingle's fingerprint sent to a block: two of its shingles are confused with a chance of 2**-40.
SENT_BYTES = 5


def word_commonness(docs: DataFrame, text: str) -> np.ndarray:
    """How common words are (4 log2 of their count), by the top bits of their fingerprints; unlisted ones count 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fp.words(data, offsets, fp.LOWER_CODES)[0] for _, data, offsets in fp.slices(batch.column(0))]
            bins, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]) >> np.uint64(64 - BIN_BITS), return_counts=True)
            often = n >= LOCAL
            yield pa.record_batch([pa.array(bins[often].astype(np.int64)), pa.array(n[often], pa.int64())], ["bin", "n"])

    counts = docs.select(text).mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << BIN_BITS, np.uint64)
    table[counts["bin"].to_numpy()] = 4 * np.log2(counts["n"].to_numpy())
    return table


def shingle_sets(texts: pa.Array, words: int, common: np.ndarray) -> Iterator[np.ndarray]:
    """Distinct shingle fingerprints of every text, sorted; their top bits say how common the words are."""
    for _, data, offsets in fp.slices(texts):
        codes, first = fp.words(data, offsets, fp.LOWER_CODES)
        shingles = fp.windows(codes, words)
        sums = np.r_[np.uint64(0), np.cumsum(common[codes >> np.uint64(64 - BIN_BITS)])]
        shingles = (np.minimum(sums[words:] - sums[:-words], 1023) << np.uint64(54) | shingles >> np.uint64(10)) if len(shingles) else shingles
        for a, b in zip(first, first[1:]):
            yield fp.distinct(shingles[a : b - words + 1]) if b - a >= words else fp.spans(codes, np.array([a]), np.array([b]))[: b - a]


def _item(shingles: np.ndarray) -> int | None:
    """Fingerprint of a whole set, None for the empty one."""
    return int(fp.mixed(shingles + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else None


def frequent_shingles(docs: DataFrame, text: str, words: int, common: np.ndarray, least: int = FREQUENT) -> np.ndarray:
    """The shingles that most documents hold, sorted; a list of bounded length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), words, common))
            keys, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            often = n >= min(LOCAL, least)
            yield pa.record_batch([pa.array(keys[often].view(np.int64)), pa.array(n[often], pa.int64())], ["shingle", "n"])

    counts = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "shingle").limit(FREQUENT_LIST).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), bool)


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys under which a set is indexed, and how many of them a similar set shares at least."""
    n = len(shingles)
    if not n:
        return shingles, 1
    often = _among(shingles, frequent)
    rare, common = shingles[~often], shingles[often]
    spare = n - -(-percent * n // 100) + 1  # any so many of a set's shingles include a shared one
    step = math.log(100 / percent) * 1.001
    own = int(math.log(n) / step)
    keys, longest = [], 0
    for level in (own, own + 1):  # similar sets have sizes of the same or neighbouring levels
        classes = max(1, round((1 - percent / 100) * math.exp(step * level) / CLASS_SIZE))
        prefix = spare + classes + EXTRA
        longest = max(longest, prefix)
        part = common[: max(0, prefix - len(rare))]
        if len(part) < 2:
            continue
        of = part % np.uint64(classes)
        part = part[np.argsort(of, kind="stable")]
        for members in np.split(part, np.cumsum(np.bincount(of.astype(np.int64), minlength=classes))[:-1]):
            i, j = np.triu_indices(len(members), 1)
            keys.append(fp.mixed(members[i] * np.uint64(3) + fp.mixed(members[j]) + np.uint64(level)))
    # of the shingles shared in both prefixes, at most one of each class adds no key
    return fp.distinct(np.concatenate([rare[:longest], *keys])), max(1, min(EXTRA + 1, n - spare + 1 - classes))


def sketch(shingles: np.ndarray) -> bytes:
    """For each of a power of two of bins, about one per shingle: whether it holds an odd number of them."""
    bins = 1 << max(6, (len(shingles) - 1).bit_length())
    held = np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return np.packbits((held & 1).astype(bool)).tobytes()


def possible_parts(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """As ``linked_parts``, with a link wherever the sketches don't rule it out."""
    m, length = len(sizes), np.array([len(s) for s in sketches])
    linked = np.zeros((m, m), bool)
    width = max(1, (1 << 18) // m)
    for size in np.unique(length):
        some = np.flatnonzero((length >= size) & (length * percent < 200 * size))  # other sizes are too far apart
        own = length[some] == size
        # halves of a longer sketch, laid over each other, are the sketch with half the bins
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint8).reshape(-1, size)) for i in some])
        both = np.zeros((int(own.sum()), len(some)))
        for at in range(0, size, width):
            part = np.unpackbits(bits[:, at : at + width], axis=1).astype(np.float32)
            both += part[own] @ part.T
        odd = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        differ = odd[own][:, None] + odd[None, :] - 2 * both
        total = sizes[some][own][:, None] + sizes[some][None, :]
        linked[np.ix_(some[own], some)] = differ * (100 + percent) <= total * (100 - percent)
    return _first_linked(linked | linked.T)


def linked_parts(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set of a block, the first set that it is linked with, directly or through others of the block."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts[column] > 1
    owner, column = owner[several], (np.cumsum(counts > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((m, m), np.int64)
    width = max(1, (1 << 21) // m)
    total = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, total, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((m, min(width, total - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        shared += (held @ held.T).astype(np.int64)  # exact: a slice has at most 2**21 columns
    return _first_linked(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))


def _first_linked(linked: np.ndarray) -> np.ndarray:
    """The first member of everyone's component, from a symmetric matrix of links."""
    np.fill_diagonal(linked, True)
    part = np.arange(len(linked))
    while True:
        least = np.where(linked, part[None, :], len(linked)).min(axis=1)
        least = least[least]
        if (least == part).all():
            return part
        part = least


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, frequent: int = FREQUENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest id that links lead to, one row per document."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("unnamed", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))  # finds a text without an id again
    common = word_commonness(rows, "text")
    often = docs.sparkSession.sparkContext.broadcast(frequent_shingles(rows, "text", words, common, frequent))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, whole, keys, least, sketches = [], [], [], [], []
            for s in shingle_sets(batch.column(1), words, common):
                sizes.append(len(s))
                whole.append(_item(s))
                own, shared = index_keys(s, often.value, percent)
                keys.append(own.view(np.int64))
                least.append(shared)
                sketches.append(sketch(s))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
            columns = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(whole, pa.int64()), pa.array(least, pa.int32()), lists, pa.array(sketches, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "unnamed", "n_shingles", "item", "least", "keys", "sketch"])

    id_type = dict(rows.dtypes)["doc_id"]
    indexed = stored(rows.mapInArrow(index, f"doc_id {id_type}, unnamed long, n_shingles long, item long, least int, keys array<long>, sketch binary"), "shingle-index")
    entries = indexed.select("item", "least", F.explode("keys").alias("key"))
    met = entries.groupBy("key").agg(F.min("item").alias("block"), F.max("item").alias("last")).where("block < last").select("key", "block")
    held = entries.join(met, "key").groupBy("item", "least", "block").agg(F.count(F.lit(1)).alias("n"))
    # similar sets share at least ``least`` keys, so each can do without the weaker half of them and still meet the other
    weakest_first = Window.partitionBy("item").orderBy("n", "block")
    held = held.withColumn("sum", F.sum("n").over(weakest_first)).withColumn("total", F.sum("n").over(Window.partitionBy("item")))
    members = stored(held.where("total >= least AND sum > floor((least - 1) / 2)").select("item", "block"), "blocks")
    possible = stored(_possible_links(indexed, members, percent), "possible-links")
    groups = connected_components(possible.select(F.col("src").alias("v")), possible).select(F.col("v").alias("item"), F.col("component").alias("block"))
    links = stored(_links(rows, indexed, groups, words, percent, common), "links")
    parts = connected_components(links.select(F.col("src").alias("v")), links)
    of = indexed.select("doc_id", "n_shingles", "item").join(parts.withColumnRenamed("v", "item"), "item", "left")
    of = of.select("doc_id", "n_shingles", F.coalesce("component", "item").alias("class"))
    first = of.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return of.join(first, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _meetings(members: DataFrame, docs: int, shingles: int) -> DataFrame:
    """Add ``meets``: the parts ``(block, part)`` of its block in which a member is compared with others."""
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / (docs // 2)), F.ceil(F.sum("n_shingles") / (shingles // 2)))
    blocks = members.groupBy("block").agg(parts.cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("item"), F.col("parts")).cast("int")
    # with several parts, each two of them meet in a block of their own
    others = F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(1)))
    meets = F.when(F.col("parts") < 3, F.array(F.lit("0"))).otherwise(
        F.transform(F.filter(others, lambda o: o != F.col("own")), lambda o: F.concat_ws("-", F.least(o, "own"), F.greatest(o, "own")))
    )
    placed = members.join(blocks, "block").withColumn("own", own)
    return placed.withColumn("meets", F.transform(meets, lambda m: F.struct("block", m.alias("part")))).drop("block", "parts", "own")


def _edges(found: Iterator[tuple[list[int], np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Edges from the items of every block to the first item of their component."""
    for items, part in found:
        items = np.array(items, np.int64)
        other = part != np.arange(len(part))
        if other.any():
            yield pa.record_batch([pa.array(items[other]), pa.array(items[part[other]])], ["src", "dst"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows ``(block, part, item, ...)`` of one part of a block at a time."""
    read = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, group in groupby(read, key=lambda r: r[:2]):
        yield list(group)


def _possible_links(indexed: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Edges ``(src, dst)`` between items of a block that their sketches allow to be linked."""
    one = indexed.where(F.col("item").isNotNull()).select("item", "n_shingles", "sketch").dropDuplicates(["item"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (list(zip(*rows)) for rows in _blocks(batches))
        return _edges((items, possible_parts(np.array(sizes), sketches, percent)) for _, _, items, sizes, sketches in columns)

    spread = _meetings(members.join(one, "item"), SKETCH_DOCS, SKETCH_SHINGLES).select(F.inline("meets"), "item", "n_shingles", "sketch")
    return spread.repartition("block", "part").sortWithinPartitions("block", "part", "item").mapInArrow(compare, "src long, dst long")


def _links(rows: DataFrame, indexed: DataFrame, members: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Edges ``(src, dst)`` between items; those of a block join exactly its linked members."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "unnamed", "n_shingles"))  # a copy with an id if there is one
    one = indexed.where(F.col("item").isNotNull()).groupBy("item").agg(first.alias("d")).select("item", "d.*")
    placed = stored(_meetings(members.join(one, "item"), BLOCK_DOCS, BLOCK_SHINGLES).select(F.col("doc_id").alias("id"), F.col("unnamed").alias("mark"), "item", "meets"), "meetings")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(1), words, common))
            same = pa.array([_item(s) == i for s, i in zip(found, batch.column(0).to_pylist())], pa.bool_())  # ids can repeat
            found = pa.array([packed(s, SENT_BYTES) for s in found], pa.binary())
            yield pa.record_batch([batch.column(0), found, batch.column(2)], ["item", "shingles", "meets"]).filter(same)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ({i: unpacked(s, SENT_BYTES) for _, _, i, s in group} for group in _blocks(batches))
        return _edges((list(of), linked_parts(list(of.values()), percent)) for of in found)

    type_of = "array<struct<block:long,part:string>>"
    texts = rows.join(placed, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("unnamed").eqNullSafe(F.col("mark"))).select("item", "text", "meets").mapInArrow(sets, f"item long, shingles binary, meets {type_of}")
    spread = texts.select(F.inline("meets"), "item", "shingles").repartition("block", "part").sortWithinPartitions("block", "part")
    return spread.mapInArrow(compare, "src long, dst long")
