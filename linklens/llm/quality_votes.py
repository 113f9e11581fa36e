"""Score text quality by the votes of the most similar labelled documents.

Texts are compared by how they are written, not by what they say: every character counts as capital, small letter, digit or itself,
and a text is described by its triples of these.  Latent semantic analysis of the labelled texts (weighted counts, then the
strongest directions of their covariance) turns the triples into short vectors.

The labelled vectors are few and go to every task, which multiplies them with its documents' vectors in blocks.  Exact cosines with
all of them pick the nearest neighbours; their labels count by similarity and by how rare the label is in the sample.

The model is fitted on at most ``SAMPLE`` labelled rows per label, those with the smallest hash of their id.  Documents that resemble no
labelled one, such as empty and NULL texts, score 0.5, as does everything without labels.  Every row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linklens.llm import fingerprints as fp

SAMPLE = 2000
BINS = 1 << 11
DIRECTIONS = 64
NEIGHBOURS = 15
# Similarities are raised to this power, so that close neighbours outvote distant ones.
SHARPNESS = 4
BLOCK_DOCS = 512

_SHAPES = np.arange(256, dtype=np.uint32)
_SHAPES[65:91] = 65
_SHAPES[[*range(97, 123), *range(128, 256)]] = 97
_SHAPES[48:58] = 48


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # of the triples
    directions: np.ndarray
    neighbours: np.ndarray  # unit vectors of the labelled texts
    votes: np.ndarray  # how much each of them counts
    labels: np.ndarray


def triple_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """How often each bin of character triples occurs, one row per text, in blocks of bounded size."""
    for _, data, offsets in fp.slices(texts):
        shapes = _SHAPES[data]
        bins = (shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]) * np.uint32(2654435761) >> np.uint32(32 - BINS.bit_length() + 1)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        whole = owner[:-2] == owner[2:]
        owner, bins = owner[:-2][whole], bins[whole]
        for first in range(0, len(offsets) - 1, BLOCK_DOCS):
            rows = min(BLOCK_DOCS, len(offsets) - 1 - first)
            a, b = np.searchsorted(owner, [first, first + rows])
            yield np.bincount((owner[a:b] - first) * BINS + bins[a:b], minlength=rows * BINS).reshape(rows, BINS)


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, size, out=np.zeros_like(rows), where=size > 1e-6)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit((np.log1p(counts) * weights).astype(np.float32))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "label", sample: int = SAMPLE) -> Model:
    """Learn from the documents that ``labels`` gives a label of 0 or 1.

    The sample is drawn from the labels, so only its texts are looked at.  Labelled ids without a text are left out; of
    repeated ids one row counts.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL")
    chosen = [known.where(F.col("label") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for value in (0, 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.astype(np.float32).tobytes() for block in triple_counts(batch.column(1)) for row in block]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary()), batch.column(2)], ["doc_id", "counts", "label"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    texts = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")  # 2 * sample rows at most
    counted = texts.mapInArrow(count, f"doc_id {dict(texts.dtypes)['doc_id']}, counts binary, label int")
    found = counted.dropDuplicates(["doc_id", "label"]).select("counts", "label").toArrow()
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), np.float32).reshape(-1, BINS)
    labels = found["label"].to_numpy()
    weights = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)) + 0.1
    known = _weighted(counts, weights)
    directions = np.linalg.eigh(known.T @ known)[1][:, : -DIRECTIONS - 1 : -1].astype(np.float32)
    sizes = np.bincount(labels, minlength=2)
    return Model(weights, directions, _unit(known @ directions), 1 / sizes[labels] if len(labels) else np.zeros(0), labels)


def _vote(vectors: np.ndarray, model: Model) -> np.ndarray:
    cosines = vectors @ model.neighbours.T
    k = min(NEIGHBOURS, cosines.shape[1])
    if not k:
        return np.full(len(vectors), 0.5)
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** SHARPNESS * model.votes[nearest]
    total = votes.sum(axis=1)
    return np.divide((votes * model.labels[nearest]).sum(axis=1), total, out=np.full(len(vectors), 0.5), where=total > 0)


def quality_score(text: Column, model: Model) -> Column:
    """How likely a text has label 1, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = (_vote(_unit(_weighted(c, model.weights) @ model.directions), model) for c in triple_counts(texts))
        return pa.array(np.concatenate([np.zeros(0), *blocks]))

    return score(text)
