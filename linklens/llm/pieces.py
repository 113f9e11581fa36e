"""Encode texts with a SentencePiece BPE model and decode them, whatever their length.

No piece holds a space after another character, so a text falls into units (spaces and what
follows them) that are encoded independently.  Texts longer than
a chunk are spread over many tasks, although a cut may fall inside a piece:

* A sequence of pieces is the model's own encoding exactly when every two neighbours, joined and
  encoded alone, come out as the same two pieces.  So encoding is a search for the best path where
  an allowed pair weighs 0 and any other minus infinity.
* The state at a cut is the piece that reaches across or up to it.  Each chunk yields its transfer
  matrix: which state at its end follows from which state at its start.
* The products of these matrices (max-plus) are associative: runs of chunks are combined in tasks of their own, then
  the products of the runs.  Backwards, the state that leads to the end is fixed at the cuts between
  runs, then at the cuts inside every run.
* With its first state known, each chunk is traced by itself.

Only the unit that a cut falls into needs the search; the library encodes the whole units inside a chunk, and shorter texts.
NULL and empty texts have no pieces.  Models must not normalise texts and must fall back to bytes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklens.llm.tables import stored

SPACE_MARK = "▁"
CHUNK_CHARS = 32_768
LONGEST_PIECE = 16
# Chunks whose matrices one task combines.
RUN_CHUNKS = 64
# Results for short texts that a worker keeps.
HELD = 100_000
START = 0  # the state at the start of a text

State = int  # characters of the piece before the cut * 64 + characters after it
Matrix = dict[State, set[State]]  # 0 where listed, minus infinity elsewhere


def _without_leading_space(model_proto: bytes) -> bytes:
    """The same model, except that it adds no space before a text, so that parts of a text can be encoded."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto.FromString(model_proto)
    if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
        raise ValueError("only models that leave texts as they are and fall back to bytes are supported")
    model.normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()


class _Model:
    """The model's encoder without its leading space, with the results for short texts kept."""

    def __init__(self, proto: bytes):
        from sentencepiece import SentencePieceProcessor

        self.sp = SentencePieceProcessor(model_proto=proto)
        self.short: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.bytes_of = [self._bytes(i) for i in range(self.sp.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.sp.id_to_piece(i)
        if self.sp.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.sp.is_control(i) else piece.replace(SPACE_MARK, " ").encode()

    def encode(self, text: str) -> bytes:
        """Ids (int32) of text that starts at a unit's start and ends at a unit's end."""
        return array("i", self.sp.encode(text)).tobytes()

    def ids(self, text: str) -> tuple[int, ...]:
        if (found := self.short.get(text)) is None:
            if len(self.short) > HELD:
                self.short.clear()
            found = self.short[text] = tuple(self.sp.encode(text))
        return found

    def is_piece(self, text: str) -> bool:
        return len(text) == 1 or len(self.ids(text)) == 1

    def follows(self, last: str | None, piece: str) -> bool:
        if last is None:
            return True
        if (found := self.pairs.get((last, piece))) is None:
            if len(self.pairs) > HELD:
                self.pairs.clear()
            found = self.pairs[last, piece] = self.ids(last + piece) == self.ids(last) + self.ids(piece)
        return found

    def next_pieces(self, text: str, here: int, last: str | None, until: int) -> Iterator[tuple[int, str]]:
        """Pieces that may follow ``last`` at ``here``, with their ends."""
        for end in range(here + 1, min(here + LONGEST_PIECE, until) + 1):
            piece = text[here:end]
            if self.is_piece(piece) and self.follows(last, piece):
                yield end, piece

    def reach(self, text: str, nodes: dict[tuple[int, str | None], int], stop: int, until: int) -> dict[tuple[int, str | None], int]:
        """Which starts lead to which (end, last piece) at ``stop`` or later; starts are bits of the nodes' numbers."""
        waiting: dict[int, dict[str | None, int]] = {}
        done = {}
        for (at, last), mask in nodes.items():
            if at >= stop:
                done[at, last] = mask
            else:
                waiting.setdefault(at, {})[last] = mask
        for here in range(min(waiting, default=stop), stop):
            for last, mask in waiting.pop(here, {}).items():
                for end, piece in self.next_pieces(text, here, last, until):
                    if end >= stop:
                        done[end, piece] = done.get((end, piece), 0) | mask
                    else:
                        row = waiting.setdefault(end, {})
                        row[piece] = row.get(piece, 0) | mask
        return done

    def paths(self, text: str, at: int, last: str | None, stop: int, until: int) -> dict[tuple[int, str], list]:
        """Allowed paths of pieces from ``at``: those whose last piece starts before ``stop`` and ends there or later.

        Pieces end at ``until`` at most.  Keys are (end, last piece); values are the pieces as linked pairs.
        """
        waiting, done = {at: {last: None}}, {}
        for here in range(at, stop):
            for before, path in waiting.pop(here, {}).items():
                for end, piece in self.next_pieces(text, here, before, until):
                    if end >= stop:
                        done[end, piece] = (path, piece)
                    else:
                        waiting.setdefault(end, {})[piece] = (path, piece)
        return done


def _path_ids(model: _Model, path) -> bytes:
    out = []
    while path:
        path, piece = path
        out.append(model.ids(piece))
    return np.array([i for ids in reversed(out) for i in ids], np.int32).tobytes()


def _boundary(text: str, start: int, stop: int, last: bool = False) -> int:
    """First (or last) place in ``start..stop`` where a space follows another character, or -1."""
    if last:
        at = stop
        while at > max(start, 1):
            at = text.rfind(" ", max(start, 1), at)
            if at < 0 or text[at - 1] != " ":
                return at
        return -1
    at = max(start, 1)
    while 0 <= (at := text.find(" ", at, stop)) and text[at - 1] == " ":
        at += 1
    return at


def _trace(model: _Model, text: str, lead: int, size: int, state: State) -> dict[State, list[tuple]]:
    """Where a chunk can end if it begins in ``state``, with the spans of whole units and the paths on the way.

    ``text`` is the chunk with ``lead`` characters before it and some after it; ``size`` is the chunk's own length.
    """
    before, after = divmod(state, 64)
    at, stop = lead + after, lead + size
    last = text[lead - before : at] or None
    done: list = []
    inner = _boundary(text, at, stop)
    if inner >= 0:
        if inner > at:
            head = [p for (end, _), p in model.paths(text, at, last, inner, inner).items() if end == inner]
            if not head:
                return {}
            done.append(head[0])
        at, last = _boundary(text, inner, stop, last=True), None
        done.append((inner, at))
    if at >= stop:  # the piece from before reaches over the whole chunk
        return {(before + size) * 64 + at - stop: done}
    ends = model.paths(text, at, last, stop, _limit(text, at, stop))
    return {(stop - end + len(piece)) * 64 + end - stop: [*done, path] for (end, piece), path in ends.items()}


def _limit(text: str, at: int, stop: int) -> int:
    """How far a piece that begins at ``at`` or later can reach past ``stop``."""
    edge = _boundary(text, at + 1, len(text))
    return edge if edge >= stop else len(text)


def _transfer(model: _Model, text: str, lead: int, size: int) -> Matrix:
    """For each state in which a chunk can begin, the states in which it can end; all in one search."""
    states, stop = _states(model, text, lead) if lead else [START], lead + size
    ends: dict[State, int] = {}
    nodes: dict[tuple[int, str | None], int] = {}
    for i, state in enumerate(states):
        before, after = divmod(state, 64)
        if after >= size:
            ends[(before + size) * 64 + after - size] = ends.get((before + size) * 64 + after - size, 0) | 1 << i
        else:
            node = lead + after, text[lead - before : lead + after] or None
            nodes[node] = nodes.get(node, 0) | 1 << i
    at, inner = lead, _boundary(text, lead, stop)
    if inner >= 0:
        whole = 0
        for (end, _), mask in model.reach(text, nodes, inner, inner).items():
            whole |= mask if end == inner else 0
        at = _boundary(text, inner, stop, last=True)
        nodes = {(at, None): whole} if whole else {}
    for (end, piece), mask in model.reach(text, nodes, stop, _limit(text, at, stop)).items():
        state = (stop - end + len(piece)) * 64 + end - stop
        ends[state] = ends.get(state, 0) | mask
    return {s: {e for e, mask in ends.items() if mask >> i & 1} for i, s in enumerate(states)}


def _states(model: _Model, text: str, lead: int) -> list[State]:
    """Every piece that could reach up to or across the start of a chunk."""
    return [
        b * 64 + a for b in range(1, min(LONGEST_PIECE, lead) + 1) for a in range(LONGEST_PIECE - b + 1)
        if lead + a <= len(text) and model.is_piece(text[lead - b : lead + a])
    ]


def _combine(left: Matrix, right: Matrix) -> Matrix:
    """Max-plus product of two transfer matrices."""
    return {a: set().union(*(right.get(b, ()) for b in found)) for a, found in left.items()}


def _states_between(matrices: list[Matrix], start: State, end: State | None) -> list[State]:
    """The state in which each of a run of chunks begins; without ``end`` the text ends with the run."""
    reached = [{start}]
    for m in matrices:
        reached.append(set().union(*(m.get(s, ()) for s in reached[-1])))
    ends = {s for s in reached.pop() if (s % 64 == 0 if end is None else s == end)}
    out = []
    for m, starts in zip(reversed(matrices), reversed(reached)):
        first = next(s for s in starts if m.get(s, set()) & ends)
        out.append(first)
        ends = {first}
    return out[::-1]


def _matrices(chunks: pa.ListScalar) -> list[Matrix]:
    whole = []
    for c in chunks.as_py():
        m: Matrix = {}
        for p in c["pairs"]:
            m.setdefault(p["a"], set()).add(p["b"])
        whole.append(m)
    return whole


def _ids_array(rows: list[bytes]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) // 4 for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def encode(docs: DataFrame, model_proto: bytes, doc_id: str = "doc_id", text: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``(doc_id, text, ids)``, one row per row of ``docs``."""
    proto = docs.sparkSession.sparkContext.broadcast(_without_leading_space(model_proto))  # one vocabulary file

    @F.arrow_udf("array<int>")
    def encode_short(texts: pa.Array) -> pa.Array:
        model = _model(proto.value)
        return _ids_array([model.encode(_prepared(t.as_py())) for t in texts])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
        for batch in batches:
            for row, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                value, pieces = _prepared(value), []
                for k, at in enumerate(range(0, len(value), chunk_chars)):
                    lead = min(at, LONGEST_PIECE)
                    pieces.append((row, k, value[at - lead : at + chunk_chars + LONGEST_PIECE], lead, min(chunk_chars, len(value) - at)))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], ["row", "chunk", "part", "lead", "size"])

    pairs = "array<struct<a:int,b:int>>"
    pairs_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
    as_pairs = lambda m: [{"a": a, "b": b} for a, ends in m.items() for b in ends]

    @F.arrow_udf(pairs)
    def transfer(parts: pa.Array, leads: pa.Array, sizes: pa.Array) -> pa.Array:
        model = _model(proto.value)
        return pa.array([as_pairs(_transfer(model, *(x.as_py() for x in chunk))) for chunk in zip(parts, leads, sizes)], pairs_type)

    @F.arrow_udf(pairs)
    def product(runs: pa.Array) -> pa.Array:
        return pa.array([as_pairs(reduce(_combine, _matrices(r))) for r in runs], pairs_type)

    @F.arrow_udf("array<int>")
    def begin(runs: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = [_states_between(_matrices(r), start.as_py(), end.as_py()) for r, start, end in zip(runs, starts, ends)]
        return pa.array(rows, pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def trace(parts: pa.Array, leads: pa.Array, sizes: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        model = _model(proto.value)
        rows = []
        for chunk in zip(parts, leads, sizes, starts, ends):
            part, lead, size, start, end = (x.as_py() for x in chunk)
            found = _trace(model, part, lead, size, start)
            steps = found[end] if end is not None else next(v for s, v in found.items() if s % 64 == 0)
            rows.append(b"".join(model.encode(part[s[0] : s[1]]) if s and isinstance(s[0], int) else _path_ids(model, s) for s in steps))
        return _ids_array(rows)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    giant = F.coalesce(F.length("text") >= chunk_chars, F.lit(False))
    short = rows.where(~giant).select("doc_id", "text", encode_short("text").alias("ids"))
    long = stored(rows.where(giant).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "giant-texts")
    chunks = long.select("row", "text").mapInArrow(cut, "row long, chunk int, part string, lead int, size int")
    chunks = stored(chunks.repartition("row", "chunk"), "chunks")
    matrices = chunks.select("row", F.floor(F.col("chunk") / RUN_CHUNKS).cast("int").alias("run"), "chunk", transfer("part", "lead", "size").alias("pairs"))
    runs = stored(matrices.groupBy("row", "run").agg(F.array_sort(F.collect_list(F.struct("chunk", "pairs"))).alias("m")), "transfer-matrices")
    nothing = F.lit(None).cast("int")
    cuts = runs.select("row", "run", product("m").alias("pairs")).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("run", "pairs"))).alias("m"))
    cuts = cuts.select("row", begin("m", F.lit(START), nothing).alias("s")).select("row", "s", F.posexplode("s").alias("run", "start"))
    inside = runs.join(cuts.select("row", "run", "start", F.get("s", F.col("run") + 1).alias("end")), ["row", "run"])
    inside = inside.select("row", "run", "end", begin("m", "start", "end").alias("s")).select("row", "run", "end", "s", F.posexplode("s").alias("i", "start"))
    starts = inside.select("row", (F.col("run") * RUN_CHUNKS + F.col("i")).alias("chunk"), "start", F.coalesce(F.get("s", F.col("i") + 1), "end").alias("end"))
    known = chunks.join(starts, ["row", "chunk"])
    traced = known.select("row", "chunk", trace("part", "lead", "size", "start", "end").alias("ids"))
    whole = traced.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("c"))
    whole = whole.select("row", F.flatten(F.transform("c", lambda c: c["ids"])).alias("ids"))
    return short.unionByName(long.join(whole, "row").select("doc_id", "text", "ids"))


def decode(ids: Column, model_proto: bytes) -> Column:
    """The texts that id arrays stand for."""
    proto = _without_leading_space(model_proto)

    @F.arrow_udf("string")
    def restore(arrays: pa.Array) -> pa.Array:
        get = _model(proto).bytes_of.__getitem__
        out = []
        for row in arrays:
            ids = row.values.to_numpy() if row.is_valid else ()
            # a part at a time: as Python numbers, ids take many times their size
            parts = [b"".join(map(get, ids[at : at + CHUNK_CHARS].tolist())) for at in range(0, len(ids), CHUNK_CHARS)]
            out.append(b"".join(parts).removeprefix(b" ").decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return restore(ids)


_LOADED: dict[int, object] = {}


def _model(proto: bytes) -> _Model:
    """The worker's own copy of a model."""
    key = hash(proto)
    if key not in _LOADED:
        _LOADED[key] = _Model(proto)
    return _LOADED[key]


def _prepared(text: str | None) -> str:
    """The text as the model sees it: with a leading space, its mark for spaces read as a space."""
    return f" {text}".replace(SPACE_MARK, " ") if text else ""
