"""Per-field similarity scores as Spark columns.

* The token-set ratio, the partial ratio and the edit distance come from one Arrow UDF, which compares each distinct value
  pair of a batch once.  The partial ratio needs the distance's alignment anyway.
* Where only the edit distance is wanted, Spark's native ``levenshtein`` gives the same number.
* The confidence score blends the three in double arithmetic:
  ``0.4 * token_set + 0.4 * partial + 0.2 * edit_similarity``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linklens.functions import fuzzy

RATIOS_TYPE = T.StructType([T.StructField(c, T.IntegerType()) for c in ("token_set", "partial", "distance")])

# Weights of the blended confidence score: token set, partial, edit similarity.
TOKEN_SET_WEIGHT = 0.4
PARTIAL_WEIGHT = 0.4
EDIT_WEIGHT = 0.2


def _ratios(a: pa.Array, b: pa.Array) -> pa.Array:
    scores = fuzzy.compare_pairs(*(x.to_numpy(zero_copy_only=False).tolist() for x in (a, b)))  # much faster than to_pylist
    return pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in scores], RATIOS_TYPE.names)


fuzzy_ratios = F.arrow_udf(_ratios, RATIOS_TYPE)
fuzzy_ratios.__doc__ = "Struct of (token_set, partial) ratios 0-100 and the edit distance; NULLs when either side is NULL."


def edit_similarity(a: Column, b: Column, distance: Column | None = None) -> Column:
    """``(1 - distance / longer_length) * 100``; 0 when both are empty.  A known edit distance is not computed again."""
    longest = F.greatest(F.length(a), F.length(b)).cast("double")
    distance = F.levenshtein(a, b) if distance is None else distance
    scaled = (F.lit(1.0) - distance.cast("double") / longest) * F.lit(100.0)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(longest == 0, F.lit(0.0))
        .otherwise(scaled)
    )


def confidence(token_set: Column, partial: Column, edit_sim: Column) -> Column:
    """Blend evaluated left to right in doubles, unrounded."""
    return (
        F.lit(TOKEN_SET_WEIGHT) * token_set.cast("double")
        + F.lit(PARTIAL_WEIGHT) * partial.cast("double")
        + F.lit(EDIT_WEIGHT) * edit_sim
    )
