"""Find what parts of a corpus share, by exchanging distinct fingerprints between chunks of documents.

Documents are dealt into chunks by ascending id, so "earlier" means an earlier chunk or an earlier place
in the same one.  A chunk sends each of its fingerprints once, however often it holds them: a passage that
a third of all documents share costs one entry per chunk.  Fingerprints are dealt into slots by
value; each slot tells the chunks which of their fingerprints matter.  Both sides are packed
arrays, a few bytes per fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklens.llm.fingerprints import distinct
from linklens.llm.tables import stored

CHUNK_BYTES = 8 << 20

ANSWER = "chunk int, keys binary"
BITS = "chunk int, slot int, keys binary"


def chunked(docs: DataFrame, doc_id: str, text: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``(chunk, doc_id, text)`` with chunks in order of id (then text), and their number."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, -(-size // chunk_bytes))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.select(F.spark_partition_id().alias("chunk"), "doc_id", "text"), "chunks"), n


def packed(keys: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of every key."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def _by_slot(keys: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by slot, and where each slot's keys begin in it."""
    slot = ((keys >> np.uint64(40)) % np.uint64(slots)).astype(np.uint16 if slots <= 1 << 16 else np.int32)
    order = np.argsort(slot, kind="stable")
    return order, np.r_[0, np.cumsum(np.bincount(slot, minlength=slots))]


def dealt(chunk: int, keys: np.ndarray, marked: np.ndarray, slots: int, width: int) -> pa.RecordBatch:
    """Rows for the slots of a chunk's distinct keys; ``marked`` keys are listed a second time.

    The slot is taken from the high half of a key, what is sent from its low bytes.
    """
    columns = []
    for part in (keys, marked):
        order, begins = _by_slot(part, slots)
        columns.append((packed(part[order], width), begins * width))
    (a, at), (b, bt) = columns
    used = np.flatnonzero(np.diff(at))
    return pa.record_batch(
        [
            pa.array(used, pa.int32()), pa.array(np.full(len(used), chunk), pa.int32()),
            pa.array([a[at[s] : at[s + 1]] for s in used], pa.binary()), pa.array([b[bt[s] : bt[s + 1]] for s in used], pa.binary()),
        ],
        ["slot", "chunk", "keys", "marked"],
    )


def by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split record batches where the chunk changes."""
    for batch in batches:
        chunks = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1), len(chunks)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield int(chunks[a]), batch.slice(a, b - a)


def shared_keys(sent: DataFrame, width: int, first_stays: bool, marked_only: bool = True) -> DataFrame:
    """Tell every chunk which of its keys other chunks hold too.

    With ``first_stays`` a key is reported to all chunks but the earliest that holds it.  Without, it is
    reported to all its chunks, with ``marked_only`` provided that one of them marked it.
    """

    def match(slot: pa.Table) -> pa.Table:
        rows = [unpacked(k.as_py(), width) for k in slot["keys"]]
        keys = np.concatenate(rows)
        chunk = np.repeat(slot["chunk"].to_numpy(), [len(r) for r in rows])
        order = np.lexsort((chunk, keys)) if first_stays else np.argsort(keys, kind="stable")
        keys, chunk = keys[order], chunk[order]
        begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        group = np.cumsum(np.r_[0, keys[1:] != keys[:-1]])
        low, high = np.minimum.reduceat(chunk, begins), np.maximum.reduceat(chunk, begins)
        chosen = low != high
        if marked_only and not first_stays:
            marked = distinct(np.concatenate([unpacked(k.as_py(), width) for k in slot["marked"]]))
            chosen &= among(keys[begins], marked)
        keep = chosen[group] & (chunk != low[group] if first_stays else True)
        keys, chunk = keys[keep], chunk[keep]
        order = np.argsort(chunk, kind="stable")
        keys, chunk = keys[order], chunk[order]
        names, at = np.unique(chunk, return_index=True)
        parts = np.split(keys, at[1:]) if len(names) else []
        return pa.table([pa.array(names, pa.int32()), pa.array([packed(p, width) for p in parts], pa.binary())], ["chunk", "keys"])

    return sent.groupBy("slot").applyInArrow(match, ANSWER)


def held_earlier(sent: DataFrame) -> DataFrame:
    """Answer every chunk, with one bit per 8-byte key that it sent, whether an earlier chunk holds the key too."""

    def match(slot: pa.Table) -> pa.Table:
        slot = slot.sort_by("chunk")
        rows = [unpacked(k.as_py(), 8) for k in slot["keys"]]
        keys = np.concatenate(rows)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        held = np.zeros(len(keys), bool)
        held[order[1:]] = ranked[1:] == ranked[:-1]
        bits = [np.packbits(part).tobytes() for part in np.split(held, np.cumsum([len(r) for r in rows])[:-1])]
        return pa.table([slot["chunk"], slot["slot"], pa.array(bits, pa.binary())], ["chunk", "slot", "keys"])

    return sent.groupBy("slot").applyInArrow(match, BITS)


def held(keys: np.ndarray, answers: pa.Table, slots: int) -> np.ndarray:
    """The answers of ``held_earlier`` to the distinct keys that a chunk sent."""
    order, begins = _by_slot(keys, slots)
    out = np.zeros(len(keys), bool)
    for slot, bits in zip(answers["slot"].to_pylist(), answers["keys"]):
        part = order[begins[slot] : begins[slot + 1]]
        out[part] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=len(part))
    return out


def told(answers: pa.Table, width: int) -> np.ndarray:
    """All keys that the slots reported to a chunk, sorted."""
    return distinct(np.concatenate([np.zeros(0, np.uint64), *(unpacked(k.as_py(), width) for k in answers["keys"])]))


def low_bytes(keys: np.ndarray, width: int) -> np.ndarray:
    return keys & np.uint64((1 << (8 * width)) - 1)


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def with_answers(chunks: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``work`` with each chunk's documents and the keys reported to it."""
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(work, schema)
