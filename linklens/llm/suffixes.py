"""Remove byte strings that documents with smaller ids contain too, by sorting suffixes in buckets.

Two suffixes that agree on ``length`` bytes are a repeat.  Sorting every suffix of a corpus at once would
take many times the corpus in memory and disk, so the sort is done blockwise with a difference cover:

1. **Cover sample.**  Positions whose remainder modulo ``PERIOD`` lies in ``COVER`` are sampled.  For any two
   positions some shift below ``PERIOD`` brings both into the sample, so every repeat of ``length`` bytes holds two
   equal sample strings of ``length - PERIOD + 1`` bytes.  The sample is ranked first, in slots of
   fingerprint order.
2. **Long ties.**  Suffixes next to a sample string that occurs again can be repeats.  Where they tie for long, they are
   settled by the sample alone: if the longer string at a sampled position starts in an earlier document too, so does every
   suffix inside it.  Of a group of copies, only the first then has suffixes left to sort.
   What is settled and what is left is stored, one bit for every byte of text.
3. **Buckets.**  The suffixes left are sorted one bucket after another.  A suffix stands as its rank, the fingerprint of
   its first ``length`` bytes, so no task needs another document's text.
4. The suffixes with an equal in a document with a smaller id mark the bytes to remove.

Matches never cross documents.  NULL texts count as empty.  Rows with equal ids never match each other; every row gives one
row.  A removed span can begin or end inside a character, so what is kept is bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linklens.llm import fingerprints as fp
from linklens.llm.chunked import BITS, among, by_chunk, chunked, dealt, held, held_earlier, low_bytes, shared_keys, told, with_answers
from linklens.llm.passages import PROBE_BYTES, SENT
from linklens.llm.tables import stored

LENGTH = 50
# A difference cover: every remainder modulo PERIOD is a difference of two members.
PERIOD, COVER = 21, [3, 6, 7, 12, 14]
BUCKETS = 2
CHUNK_BYTES = 4 << 20
NONE = np.zeros(0, np.uint64)


def _sample(offsets: np.ndarray, size: int) -> np.ndarray:
    """Sampled positions of a run of texts, counted from each text's start, at which ``size`` bytes are left."""
    found = [np.zeros(0, np.int64)]
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= size:
            at = (np.arange(start, end, PERIOD)[:, None] + np.array(COVER)).ravel()
            found.append(at[: np.searchsorted(at, end - size, "right")])
    return np.concatenate(found)


def _samples(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: first row, prefix sums of its bytes, offsets, sampled places and their fingerprints."""
    for row, data, offsets in fp.slices(texts):
        sums = fp.prefix_sums(fp.BYTE_CODES[data])
        at = _sample(offsets, size)
        yield row, sums, offsets, at, fp.between(sums, at, at + size)


def _near_shared(texts: pa.Array, hits: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: first row, prefix sums, offsets, and which suffixes hold a sample string that occurs again."""
    runs = list(_samples(texts, length - PERIOD + 1))
    own = np.sort(np.concatenate([NONE, *(low_bytes(keys, PROBE_BYTES) for *_, keys in runs)]))
    hits = fp.distinct(np.concatenate([hits, own[1:][own[1:] == own[:-1]]]))  # what repeats inside this chunk counts as well
    for row, sums, offsets, at, sample in runs:
        n = max(len(sums) - length, 0)
        hit = at[among(low_bytes(sample, PROBE_BYTES), hits)]
        near = fp.covered(np.maximum(hit - PERIOD + 1, 0), PERIOD, n + PERIOD)[:n]
        yield row, sums, offsets, near & fp.within_texts(offsets, length, n)


class _Chunk:
    """A chunk's documents by id, with the answers of earlier steps."""

    def __init__(self, docs: pa.Table, answers: pa.Table, length: int, slots: int):
        self.docs = docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"))
        self.answers, self.length, self.slots = answers, length, slots
        self.chunk = docs["chunk"][0].as_py() if docs.num_rows else 0
        ids = self.docs["doc_id"].to_pylist()
        # Rows with equal ids count as one document.
        self.group = np.cumsum([0, *(a != b for a, b in zip(ids, ids[1:]))])[: len(ids)]
        self.texts = self.docs["text"].combine_chunks() if ids else pa.array([], pa.string())

    def _answers(self, step: str) -> pa.Table:
        return self.answers.filter(pc.equal(self.answers["step"], step))

    def _repeated(self, keys: np.ndarray, owners: np.ndarray, step: str) -> np.ndarray:
        """Which strings start in an earlier document too, in this chunk or in one before."""
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        begins = np.r_[True, ranked[1:] != ranked[:-1]][: len(keys)]
        same = np.cumsum(begins) - 1
        out = np.zeros(len(keys), bool)
        out[order] = held(ranked[begins], self._answers(step), self.slots)[same] | (owners[order[begins]][same] < owners[order])
        return out

    def _owners(self, row: int, offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.group[np.searchsorted(offsets, at, "right") - 1 + row]

    def long_strings(self) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
        """Per run, offsets, possible repeats and sampled places among them; then the long strings there and their documents."""
        size, runs, keys, owners = self.length + PERIOD - 1, [], [NONE], [np.zeros(0, np.int64)]
        for row, sums, offsets, near in _near_shared(self.texts, told(self._answers("sample"), PROBE_BYTES), self.length) if len(self.texts) else ():
            at = _sample(offsets, size)
            at = at[near[at]]
            runs.append((offsets, near, at))
            keys.append(fp.between(sums, at, at + size))
            owners.append(self._owners(row, offsets, at))
        return runs, np.concatenate(keys), np.concatenate(owners)

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """For every byte, whether long ties settle its suffix as a repeat, and whether its suffix is still open."""
        runs, keys, owners = self.long_strings()
        repeated = np.split(self._repeated(keys, owners, "long"), np.cumsum([len(at) for *_, at in runs])[:-1])
        settled, left = [np.zeros(0, bool)], [np.zeros(0, bool)]
        for (offsets, near, at), old in zip(runs, repeated):
            known = fp.covered(at[old], PERIOD, len(near))
            rest = np.zeros(offsets[-1] - len(near), bool)  # too close to the end for a whole string
            settled += [known, rest]
            left += [near & ~known, rest]
        return np.concatenate(settled), np.concatenate(left)

    def open_suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The settled repeats, the places of open suffixes, their strings and their documents."""
        settled, left = (np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool) for bits in self._answers("state").sort_by("slot")["keys"].to_pylist())
        places, keys, owners, base = [np.zeros(0, np.int64)], [NONE], [np.zeros(0, np.int64)], 0
        for row, data, offsets in fp.slices(self.texts):
            at = np.flatnonzero(left[base : base + len(data)])
            if len(at):
                keys.append(fp.between(fp.prefix_sums(fp.BYTE_CODES[data]), at, at + self.length))
                owners.append(self._owners(row, offsets, at))
                places.append(at + base)
            base += len(data)
        return settled[:base], np.concatenate(places), np.concatenate(keys), np.concatenate(owners)

    def removed(self) -> np.ndarray:
        """For every byte of the chunk, whether it goes."""
        if not len(self.texts):
            return np.zeros(0, bool)
        known, places, keys, owners = self.open_suffixes()
        for bucket in range(BUCKETS):
            at = np.flatnonzero(keys % np.uint64(BUCKETS) == bucket)
            known[places[at[self._repeated(keys[at], owners[at], f"bucket {bucket}")]]] = True
        return fp.covered(np.flatnonzero(known), self.length, len(known))


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``; ``length`` must exceed ``PERIOD``."""
    chunks, n = chunked(docs, doc_id, text, chunk_bytes)

    def rank_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in by_chunk(batches):
            keys = fp.distinct(np.concatenate([NONE, *(keys for *_, keys in _samples(batch.column(2), length - PERIOD + 1))]))
            yield dealt(chunk, keys, NONE, n, PROBE_BYTES)

    def sent(chunk: _Chunk, keys: np.ndarray) -> pa.Table:
        return pa.Table.from_batches([dealt(chunk.chunk, fp.distinct(keys), NONE, n, 8)])

    def long_ties(docs: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(docs, answers, length, n)
        return sent(chunk, chunk.long_strings()[1])

    def settle(docs: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(docs, answers, length, n)
        bits = [np.packbits(b).tobytes() for b in chunk.settle()]
        return pa.table([pa.array([chunk.chunk] * 2, pa.int32()), pa.array([0, 1], pa.int32()), pa.array(bits, pa.binary())], ["chunk", "slot", "keys"])

    def suffixes(bucket: int):
        def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
            chunk = _Chunk(docs, answers, length, n)
            keys = chunk.open_suffixes()[2]
            return sent(chunk, keys[keys % np.uint64(BUCKETS) == bucket])

        return send

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(docs, answers, length, n)
        gone, docs = chunk.removed(), chunk.docs
        values = [t.as_py().encode() for t in docs["text"]]
        sizes = np.array([len(v) for v in values], np.int64)
        ends = np.cumsum(sizes)
        kept, removed, spans = [], [], []
        for value, a, b in zip(values, ends - sizes, ends):
            lost = gone[a:b]
            count = int(np.count_nonzero(lost))
            removed.append(count)
            spans.append(int(np.count_nonzero(lost[1:] & ~lost[:-1]) + lost[0]) if count else 0)
            kept.append(np.frombuffer(value, np.uint8)[~lost].tobytes() if count else value)
        return pa.table(
            [docs["doc_id"], pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    id_type = dict(chunks.dtypes)["doc_id"]
    sample = stored(shared_keys(chunks.mapInArrow(rank_sample, SENT), PROBE_BYTES, first_stays=False, marked_only=False), "cover-sample")
    answers = sample.selectExpr("chunk", "-1 AS slot", "keys", "'sample' AS step")
    ties = stored(held_earlier(with_answers(chunks, answers, long_ties, SENT)), "long-ties")
    state = with_answers(chunks, answers.unionByName(ties.selectExpr("*", "'long' AS step")), settle, BITS)
    answers = state = stored(state.selectExpr("*", "'state' AS step"), "open-suffixes")
    for bucket in range(BUCKETS):
        repeats = stored(held_earlier(with_answers(chunks, state, suffixes(bucket), SENT)), "suffix-bucket")
        answers = answers.unionByName(repeats.selectExpr("*", f"'bucket {bucket}' AS step"))
    return with_answers(chunks, answers, cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
