"""Remove passages of words that occur earlier in the corpus.

A word goes if a window of ``window`` consecutive words around it also starts earlier: in a document
with a smaller id, or further up in the same one.

1. **Anchors.**  Every document is cut into non-overlapping blocks of half a window; their
   fingerprints form the index.  Any repeated window holds at least one whole block of its counterpart.
2. **Probes.**  Every rolling window of a block's length, in every document, is looked up in the index.
3. **Extension.**  Around each hit, the full windows that contain it are compared, again by fingerprint, and
   overlapping repeated windows join into maximal repeats.  All places with the same words are compared as
   one class, never pair by pair.

Fingerprints have 64 bits.  Words are runs of anything but the six ASCII white-space characters.  NULL and empty texts
have no words.  Rows with equal ids are ordered by text; every row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linklens.llm import fingerprints as fp
from linklens.llm.chunked import among, by_chunk, chunked, dealt, low_bytes, shared_keys, told, with_answers
from linklens.llm.tables import stored

WINDOW = 20
# Bytes sent per anchor or probe; a false hit only costs a comparison of full windows.
PROBE_BYTES = 5
SENT = "slot int, chunk int, keys binary, marked binary"


def _runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in fp.slices(texts):
        yield row, *fp.words(data, offsets)


def _block_start(first: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of n word positions begin a block, counted from the start of their text."""
    owner = np.repeat(first[:-1], np.diff(first))[:n]
    return (np.arange(n) - owner) % size == 0


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: ``kept`` is the remaining words joined by one space."""
    block = window // 2
    chunks, n = chunked(docs, doc_id, text)

    def anchors_and_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in by_chunk(batches):
            probes, anchors = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for _, codes, first in _runs(batch.column(2)):
                keys = fp.windows(codes, block)
                inside = fp.within_texts(first, block, len(keys))
                probes.append(keys[inside])
                anchors.append(keys[inside & _block_start(first, len(keys), block)])
            yield dealt(chunk, fp.distinct(np.concatenate(probes)), fp.distinct(np.concatenate(anchors)), n, PROBE_BYTES)

    def full_windows(docs: pa.Table, answers: pa.Table) -> pa.Table:
        hits, found = told(answers, PROBE_BYTES), [np.zeros(0, np.uint64)]
        if not docs.num_rows or not len(hits):
            return pa.Table.from_batches([], dealt(0, found[0], found[0], n, 8).schema)
        for _, codes, first in _runs(docs["text"].combine_chunks()):
            keys = fp.windows(codes, window)
            hit = np.flatnonzero(among(low_bytes(fp.windows(codes, block), PROBE_BYTES), hits))
            near = fp.covered(np.maximum(hit - window + block, 0), window - block + 1, len(keys)) if len(keys) else np.zeros(0, bool)
            found.append(keys[near & fp.within_texts(first, window, len(keys))])
        keys = fp.distinct(np.concatenate(found))
        return pa.Table.from_batches([dealt(docs["chunk"][0].as_py(), keys, keys[:0], n, 8)])

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        earlier, texts = told(answers, 8), docs["text"].combine_chunks()
        keys, inside, firsts, sizes = [], [], [], []
        for _, codes, first in _runs(texts):
            k = np.zeros(len(codes), np.uint64)
            w = fp.windows(codes, window)
            k[: len(w)] = w
            keys.append(k)
            inside.append(np.r_[fp.within_texts(first, window, len(w)), np.zeros(len(codes) - len(w), bool)])
            sizes.append(np.diff(first))
        keys, at = np.concatenate([np.zeros(0, np.uint64), *keys]), np.flatnonzero(np.concatenate([np.zeros(0, bool), *inside]))
        own = keys[at]
        _, first_place = np.unique(own, return_index=True)
        repeated = np.ones(len(own), bool)
        repeated[first_place] = False  # first in this chunk
        repeated |= among(own, earlier)
        gone = fp.covered(at[repeated], window, len(keys))
        sizes = np.concatenate([np.zeros(0, np.int64), *sizes])
        ends = np.cumsum(sizes)
        removed = np.diff(np.r_[0, np.cumsum(gone)][np.r_[0, ends]])
        kept = []
        for value, a, b, lost in zip(texts, ends - sizes, ends, removed):
            words = value.as_py().encode().split()
            kept.append(b" ".join(compress(words, ~gone[a:b]) if lost else words))
        return pa.table([docs["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    id_type = dict(chunks.dtypes)["doc_id"]
    hits = stored(shared_keys(chunks.mapInArrow(anchors_and_probes, SENT), PROBE_BYTES, first_stays=False), "hits")
    earlier = stored(shared_keys(with_answers(chunks, hits, full_windows, SENT), 8, first_stays=True), "repeats")
    return with_answers(chunks, earlier, cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")
