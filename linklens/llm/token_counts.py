"""Count the tokens of every document without producing token ids.

Byte-level BPE splits a text into pre-tokens (words with their leading space,
numbers, punctuation) and never merges across them, so a document's token count is
the sum over its distinct pre-tokens of occurrences times pieces.

1. One pass over the texts counts every distinct pre-token of the corpus.  The most
   frequent ones (a bounded list, which holds most occurrences) are tokenized once.
2. A second pass counts pre-tokens per document and adds up their pieces.  Those
   outside the list are tokenized where they occur; a task remembers a bounded
   number of them.  No pre-token is sent anywhere in this pass, so nothing depends
   on how many documents share one.

Empty and NULL texts have 0 bytes and 0 tokens; every input row gives one output row,
repeated ids included.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklens.llm.tables import text_slices

# The pre-token pattern of byte-level BPE vocabularies.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens tokenized once for all tasks: at most this many, each of at most so many characters.
FREQUENT = 200_000
FREQUENT_CHARS = 32
# Distinct pre-tokens a task holds before it passes their counts on or forgets their pieces.
HELD = 100_000
# How byte-level vocabularies write the ASCII characters: those that print stand for themselves.
ASCII_BYTES = {b: 256 + b for b in range(33)} | {127: 289}


def special_strings(tokenizer_json: str) -> list[str]:
    """Strings that the tokenizer reads as one token wherever they occur, after checking the file's kind."""
    spec = json.loads(tokenizer_json)
    pre = spec.get("pre_tokenizer") or {}
    if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError("only byte-level tokenizers without normalizer or prefix space are supported")
    added = spec.get("added_tokens", [])
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("added tokens that take in their surroundings are not supported")
    return [t["content"] for t in added]


def _splitter(specials: list[str]):
    """text -> its pre-tokens, special strings being pre-tokens of their own."""
    words = regex.compile(PRE_TOKEN).findall
    if not specials:
        return words
    cut = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")")

    def split(text: str) -> list[str]:
        if not any(s in text for s in specials):
            return words(text)
        return [w for i, part in enumerate(cut.split(text)) for w in ([part] if i % 2 else words(part))]

    return split


def _piece_counter(tokenizer_json: str, specials: list[str]) -> Callable[[list[str]], list[int]]:
    """pre-tokens -> how many tokens each of them gives."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge = tokenizer.model.tokenize

    def count(words: list[str]) -> list[int]:
        # an ASCII pre-token needs no further splitting, which takes the library longer than the merges
        plain = [w.isascii() and w not in specials for w in words]
        others = iter(tokenizer.encode_batch([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [len(merge(w.translate(ASCII_BYTES)) if p else next(others)) for w, p in zip(words, plain)]

    return count


def pre_token_counts(docs: DataFrame, specials: list[str], text: str = "text") -> DataFrame:
    """``(pre_token, occurrences)`` for every distinct pre-token of the corpus."""

    def counted_words(seen: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["pre_token", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = _splitter(specials), Counter()
        for part in text_slices(batches, 0):
            for value in part.column(0).to_pylist():
                seen.update(split(value))
                if len(seen) > HELD:
                    yield counted_words(seen)
                    seen.clear()
        yield counted_words(seen)

    counted = docs.select(F.col(text)).where(F.col(text) != "").mapInArrow(count, "pre_token string, n long")
    return counted.groupBy("pre_token").agg(F.sum("n").alias("occurrences"))


def count_tokens(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)``, one row per row of ``docs``."""
    specials = special_strings(tokenizer_json)
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(tokenizer_json)  # one vocabulary file

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_counter(vocabulary.value, specials)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(pieces(batch.column(0).to_pylist()), pa.int64())], ["pre_token", "pieces"])

    top = (
        pre_token_counts(docs, specials, text).where(F.length("pre_token") <= FREQUENT_CHARS)
        .orderBy(F.desc("occurrences"), "pre_token").limit(FREQUENT).select("pre_token")
        .repartition(context.defaultParallelism).mapInArrow(tokenize, "pre_token string, pieces long").toArrow()
    )
    shared = context.broadcast(dict(zip(top.column(0).to_pylist(), top.column(1).to_pylist())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces, frequent, rare = _splitter(specials), _piece_counter(vocabulary.value, specials), shared.value, {}
        for part in text_slices(batches, 2):
            totals = []
            for value in part.column(2).to_pylist():
                words = Counter(split(value))
                new = [w for w in words if w not in frequent and w not in rare]
                if len(rare) + len(new) > HELD:
                    rare.clear()
                    new = [w for w in words if w not in frequent]
                rare.update(zip(new, pieces(new)))
                totals.append(sum(n * (frequent[w] if w in frequent else rare[w]) for w, n in words.items()))
            yield pa.record_batch([*part.columns[:2], pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.octet_length(value).cast("long").alias("n_bytes"), value.alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
