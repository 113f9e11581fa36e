"""Format conversations for training, with typed content, and read them back.

A turn's content is a list of typed parts.  A visitor turns each part into text: text parts are
escaped, image, audio and document parts become numbered placeholders, and the turn records each
attachment's reference and how many tokens it will take up in the model.

Every turn becomes one segment of the formatted conversation: opening mark, role, content, closing
mark.  Strings that a chat template uses for control are broken up wherever a text contains
them, so no text can forge a turn; :func:`read_turns` undoes this exactly.  The loss mask covers the
content of assistant turns.

Segments are rows, so a huge conversation is formatted by many tasks; only its digest reads it in
order, one turn at a time.  Turns with equal numbers are ordered by role, then text.  NULL texts and
roles count as empty, and rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of common chat templates.
CONTROL = [
    TURN, BODY, END, "<|image", "<|audio", "<|document", "<|im_start|>", "<|im_end|>", "<|endoftext|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
]
ATTACHMENTS = ("image", "audio", "document")
PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
PATCH, AUDIO_TOKENS_A_SECOND, TOKENS_A_PAGE = 14, 25, 800

# A control string is broken by a backslash after its first character; backslashes are doubled first.
_OPENING = "(?=(?:" + "|".join(re.escape(c) for c in CONTROL) + "))(.)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), r"\\", r"\\\\"), _OPENING, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _visit(part: Column, place: Column) -> Column:
    """One part as ``(marker, text)``: attachments become placeholders; ``place`` numbers the parts of a turn."""
    placeholder = F.concat(F.lit("<|"), part["type"], F.lit(":"), place.cast("string"), F.lit("|>"))
    marker = F.coalesce(part["type"].isin(*ATTACHMENTS), F.lit(False))
    return F.struct(marker.alias("marker"), F.when(marker, placeholder).otherwise(F.coalesce(part["text"], F.lit(""))).alias("text"))


def _body(parts: Column) -> Column:
    """The text of a turn.  Neighbouring texts are joined before they are escaped, as a control string can lie across them."""

    def join(done: Column, part: Column) -> Column:
        last = F.element_at(done, -1)
        both = F.struct(F.lit(False).alias("marker"), F.concat(last["text"], part["text"]).alias("text"))
        joins = F.when(F.size(done) > 0, ~last["marker"] & ~part["marker"]).otherwise(False)
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))).otherwise(F.concat(done, F.array(part)))

    runs = F.aggregate(F.transform(parts, _visit), F.array().cast("array<struct<marker:boolean,text:string>>"), join)
    return F.array_join(F.transform(runs, lambda r: F.when(r["marker"], r["text"]).otherwise(escape(r["text"]))), "")


def _tokens(part: Column) -> Column:
    """Tokens that an attachment expands to; unknown sizes count as one unit."""
    units = lambda x: F.ceil(F.coalesce(x, F.lit(1)))
    return (
        F.when(part["type"] == "image", units(part["width"] / PATCH) * units(part["height"] / PATCH))
        .when(part["type"] == "audio", units(part["seconds"] * AUDIO_TOKENS_A_SECOND))
        .when(part["type"] == "document", F.coalesce(part["pages"], F.lit(1)) * TOKENS_A_PAGE)
        .otherwise(0).cast("long")
    )


def format_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", parts: str | None = None) -> DataFrame:
    """One segment per turn: ``conv_id, turn, formatted, loss_start, loss_end, attachments``.

    ``parts`` names a column of type :data:`PARTS`; without it ``text`` is the only part.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        (F.coalesce(F.col(parts), F.array()) if parts else F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), *[
            F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))
        ]))).alias("parts"),
    )
    attached = F.filter("parts", lambda p: p["type"].isin(*ATTACHMENTS))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    body = _body(F.col("parts")) if parts else escape(F.col("parts")[0]["text"])
    start = F.length("head")
    return rows.select("conv_id", "turn", "role", head.alias("head"), body.alias("body"), F.transform(
        attached, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens"))
    ).alias("attachments")).select(
        "conv_id", "turn", F.concat("head", "body", F.lit(END)).alias("formatted"),
        start.alias("loss_start"), F.when(F.col("role") == "assistant", start + F.length("body")).otherwise(start).alias("loss_end"), "attachments",
    )


def read_turns(segments: DataFrame) -> DataFrame:
    """Parse segments: ``role`` and ``text`` as they were, and ``loss``, the text under the loss mask."""
    inside = F.regexp_extract("formatted", r"(?s)^<\|turn\|>(.*?)<\|text\|>(.*)<\|end\|>$", 2)
    role = F.regexp_extract("formatted", r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)
    masked = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return segments.select("*", unescape(role).alias("role"), unescape(inside).alias("text"), unescape(masked).alias("loss"))


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Per conversation: turns, digest of roles and texts, characters and digest under the loss mask, formatted length."""
    order = ["conv_id", "turn", "role", "text"]
    rows = read_turns(segments).select(*order, "loss", F.length("formatted").cast("long").alias("size"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, state, done = None, None, []

        def close() -> None:
            if state:
                done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        def out() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[] for _ in names]
            done.clear()
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for conv, _, role, text, loss, size in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    close()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += size
            yield out()
        close()
        yield out()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    rows = rows.withColumn("conv_id", F.col("conv_id").cast("long"))
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(digest, schema)
