"""Weight rows so that each group of exact and near-duplicate texts counts about once in corpus-wide sums.

Texts are treated as duplicates if they collide in any MinHash LSH band of their word trigrams. A text gets a nonzero
weight only if it has the lowest hash in all its buckets. This avoids generating candidate pairs and transitively
merging dissimilar texts through chains of weak matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, when, xxhash64

from quadrat.llm.arrays import to_list_array, splitmix64
from quadrat.llm.corpus import make_text_udf
from quadrat.llm.words import split_terms
from quadrat.plans.skew import balanced_join

# Texts with 70% trigram similarity almost always collide in some band; at 20%, one pair in 26 does.
_NUM_BANDS = 24
_MINHASH_MULTIPLIERS = (
    splitmix64(np.arange(1, 4 * _NUM_BANDS + 1)) | np.uint64(1)
).reshape(_NUM_BANDS, 4)


def compute_duplicate_weights(df: DataFrame) -> DataFrame:
    """Return the ``digest`` and per-row ``weight`` of each ``text`` whose weight is below 1."""
    bands_df = df.select(
        xxhash64("text").alias("digest"),
        make_text_udf(_compute_lsh_bands, "array<bigint>")("text").alias("bands"),
    )
    # A plain explode adds a filter for empty arrays, which would recompute all bands in a second Python worker.
    bucket_members = bands_df.select("digest", explode_outer("bands").alias("band"))
    representatives = (
        bucket_members.groupBy("band")
        .agg(F.min("digest").alias("digest"))
        .selectExpr("digest", "1 AS led", "0 AS copies")
    )
    occurrences = df.selectExpr("xxhash64(text) AS digest", "0 AS led", "1 AS copies")
    weight = when(F.sum("led") == _NUM_BANDS, 1 / F.sum("copies")).otherwise(0.0)
    return (
        representatives.unionByName(occurrences)
        .groupBy("digest")
        .agg(weight.alias("weight"))
        .filter("weight < 1")
    )


def apply_duplicate_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each row's ``text``, which must not be null, and its ``weight``, defaulting to 1.

    ``weights`` is the materialized output of ``compute_duplicate_weights``.
    """
    hashed_df = df.select("text", xxhash64("text").alias("digest"))
    return balanced_join(hashed_df, weights, ["digest"], "left").selectExpr(
        "text", "coalesce(weight, 1D) AS weight"
    )


def _compute_lsh_bands(texts: pa.Array) -> pa.Array:
    terms = split_terms(texts)
    trigrams, _ = terms.shingles(terms.hashes(), 3)
    non_empty_rows = np.flatnonzero(terms.counts)
    bands = np.tile(_MINHASH_MULTIPLIERS[:, 0], (len(texts), 1))
    starts = terms.bounds[non_empty_rows]
    products = np.empty_like(trigrams)
    for multipliers in _MINHASH_MULTIPLIERS.T:
        minhashes = [
            np.minimum.reduceat(np.multiply(trigrams, multiplier, out=products), starts)
            for multiplier in multipliers
        ]
        bands[non_empty_rows] = splitmix64(
            bands[non_empty_rows] + np.stack(minhashes, axis=1)
        )
    return to_list_array(
        bands.ravel().view(np.int64), _NUM_BANDS * np.arange(len(texts) + 1)
    )
