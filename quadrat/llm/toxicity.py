"""Score toxicity with non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

There are no labelled negatives. Unlabelled text is a mixture whose toxic fraction is the class prior, so the
negative-class risk is estimated as the risk on unlabelled text minus the prior times the risk on toxic text.
Overfitting drives this estimate negative, so it is clamped at zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint

from quadrat.llm.arrays import distinct, release_memory, iter_text_slices
from quadrat.llm.copies import compute_duplicate_weights, apply_duplicate_weights
from quadrat.llm.corpus import (
    SampleLimits,
    map_texts,
    make_text_udf,
    sanitize_text,
    collect_training_sample,
)
from quadrat.llm.cues import CueFinder, extract_candidate_cues
from quadrat.llm.linear import SparseMatrix, minimize_adam, sigmoid
from quadrat.llm.words import split_terms
from quadrat.plans.lineage import scratch

# A cue must occur in at least two toxic texts and have at least this estimated precision.
_MIN_PRECISION = 0.4
_EDITED_PART = 8
_TYPICAL_TERMS = 200


class ToxicityModel(NamedTuple):
    """A linear model: ``cues`` holds sorted hashes; ``weights`` holds the cue weights, length penalty and bias."""

    cues: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score in [0, 1] for each text in a slice."""
        return _Scorer(self).scores(texts)


class _Scorer:
    """Scores texts with a ``CueFinder`` that is built lazily in each task and reused across slices."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._finder = None

    def scores(self, texts: pa.Array) -> pa.Array:
        self._finder = self._finder or CueFinder(self._model.cues)
        return pa.array(
            sigmoid(_features(texts, self._finder).times(self._model.weights))
        )


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    class_prior: float,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model on the ``text`` of both inputs. ``class_prior`` is the toxic fraction of the unlabelled rows.

    Weights are fitted on a sample of each input, bounded by ``limits``. Candidate cues come from the toxic sample and
    are selected by their hit counts over both full inputs. An extra sample of toxic near-duplicates, one eighth the
    size, lets the model recognise a heavily duplicated text even if it shares no cue with any other text.

    Exact and near-duplicates count once, and every cue that passes the filters is kept. If there are no toxic or no
    unlabelled texts, the model always predicts the prior.
    """
    if not 0 <= class_prior <= 1:
        raise ValueError(f"the class prior must be from 0 to 1, not {class_prior}")
    with scratch(toxic.sparkSession) as staging:
        toxic, unlabelled = (
            df.select(sanitize_text().alias("text")) for df in (toxic, unlabelled)
        )
        toxic, duplicate_weights = staging.store(toxic), staging.store(
            compute_duplicate_weights(unlabelled)
        )
        toxic, unlabelled = apply_duplicate_weights(
            toxic, staging.store(compute_duplicate_weights(toxic))
        ), apply_duplicate_weights(unlabelled, duplicate_weights)
        positives, unlabelled_sample = (
            collect_training_sample(df.filter("weight > 0").select("text"), limits)[
                "text"
            ].combine_chunks()
            for df in (toxic, unlabelled)
        )
        if not len(positives) or not len(unlabelled_sample):
            return _prior_only_model(_clip_prior(class_prior))
        # Adjust the prior: duplicates may be mostly toxic or mostly clean, so deduplication shifts the class balance.
        toxic_retention = min(
            _mean_weight(toxic),
            _mean_weight(apply_duplicate_weights(toxic, duplicate_weights)) or 1,
        )
        prior = _clip_prior(class_prior * toxic_retention / _mean_weight(unlabelled))
        reduced_limits = SampleLimits(
            limits.rows // _EDITED_PART, limits.text_bytes // _EDITED_PART
        )
        near_duplicates = collect_training_sample(
            toxic.filter("weight = 0").select("text"), reduced_limits
        )["text"].combine_chunks()
        cues, llr = _select_cues(
            _find_candidate_cues(pa.concat_arrays([positives, near_duplicates])),
            toxic,
            unlabelled,
            prior,
        )

    release_memory()
    # The L1 penalty is a fraction of the cost of one false negative, and grows as a cue's log-likelihood ratio drops.
    l1_penalty = np.concatenate([llr**-0.5, [0.05, 0]]) * prior / len(positives)
    finder = CueFinder(cues)
    duplicate_features = (
        _features(near_duplicates, finder) if len(near_duplicates) else None
    )
    risk = _NonNegativeRisk(
        _features(positives, finder),
        _features(unlabelled_sample, finder),
        prior,
        duplicate_features,
    )
    initial_weights = np.append(np.zeros(len(cues)), _prior_only_model(prior).weights)
    lower_bounds = np.append(np.zeros(len(cues) + 1), -np.inf)
    return ToxicityModel(
        cues,
        minimize_adam(
            lambda weights: risk.gradient(weights) + l1_penalty,
            initial_weights,
            300,
            0.15,
            lower_bounds,
        ),
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column with a score in [0, 1] for each full ``text``.

    Null text is treated as empty and scored by the bias alone. Identical texts get identical scores. All rows are
    preserved regardless of their other columns, and empty input produces empty output.
    """
    return docs.withColumn(
        "toxicity", make_text_udf(_Scorer(model).scores, "double")(sanitize_text())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows that ``with_toxicity`` would score below ``threshold``, leaving their columns unchanged."""
    return docs.filter(
        make_text_udf(_Scorer(model).scores, "double")(sanitize_text()) < threshold
    )


def _clip_prior(prior: float) -> float:
    return min(max(prior, 1e-6), 1 - 1e-6)


def _prior_only_model(prior: float) -> ToxicityModel:
    return ToxicityModel(
        np.empty(0, np.uint64), np.array([0, np.log(prior / (1 - prior))])
    )


def _mean_weight(df: DataFrame) -> float:
    """Return the mean ``weight``, rounding the sum so that it does not depend on summation order."""
    return df.agg(F.round(F.sum("weight"), 3) / count("*")).first()[0]


class _NonNegativeRisk(NamedTuple):
    """The non-negative risk under the sigmoid loss, scaled to equal 1 at a score of 0.5."""

    positives: SparseMatrix
    mixture: SparseMatrix
    prior: float
    copies: SparseMatrix | None

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        (toxic_score, toxic_grad), (score, grad) = (
            _mean_score(x, weights) for x in (self.positives, self.mixture)
        )
        positive_risk_grad = -self.prior * toxic_grad
        if self.copies is not None:
            # A missed near-duplicate costs the same as any false negative, but updates only its cue weights.
            duplicate_weight = (
                self.prior * self.copies.shape[0] / self.positives.shape[0]
            )
            positive_risk_grad[:-2] -= (
                duplicate_weight * _mean_score(self.copies, weights)[1][:-2]
            )
        negative_risk_grad = (
            grad - self.prior * toxic_grad if score >= self.prior * toxic_score else 0
        )
        return 2 * (positive_risk_grad + negative_risk_grad)


def _mean_score(
    features: SparseMatrix, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    scores = sigmoid(features.times(weights))
    return scores.mean(), features.transposed().times(scores * (1 - scores)) / len(
        scores
    )


def _find_candidate_cues(positives: pa.Array) -> np.ndarray:
    """Return the hashes of the terms and subwords that occur in at least two texts."""
    seen = repeated = np.empty(0, np.uint64)
    for text_slice in iter_text_slices(positives):
        terms = split_terms(positives[text_slice])
        candidates = extract_candidate_cues(terms)
        doc_freq = np.bincount(
            CueFinder(candidates).hits(terms)[0].columns, minlength=len(candidates)
        )
        repeated = distinct(
            repeated,
            candidates[doc_freq > 1],
            np.intersect1d(seen, candidates, assume_unique=True),
        )
        seen = distinct(seen, candidates)
    return repeated


def _select_cues(
    candidates: np.ndarray, positives: DataFrame, unlabelled: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates that are over-represented in toxic text, and their log-likelihood ratios."""
    (toxic_hits, num_toxic), (unlabelled_hits, num_unlabelled) = (
        _total_hits(df, candidates) for df in (positives, unlabelled)
    )
    toxic_rate = toxic_hits / num_toxic
    unlabelled_rate = unlabelled_hits / num_unlabelled
    pooled_rate = (toxic_hits + unlabelled_hits) / (num_toxic + num_unlabelled)
    llr = toxic_hits * np.log(toxic_rate / pooled_rate) + unlabelled_hits * np.log(
        unlabelled_rate / pooled_rate
    )
    llr[
        (toxic_rate <= unlabelled_rate)
        | (prior * toxic_rate < _MIN_PRECISION * unlabelled_rate)
    ] = 0
    return candidates[llr > 0], llr[llr > 0]


def _total_hits(df: DataFrame, cues: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weighted hit count of each cue and the weighted number of texts."""
    partial_counts = map_texts(
        df.filter("weight > 0"),
        partial(_count_hits, cues=cues),
        "place bigint, hits double",
    )
    # The weights of a text's exact duplicates sum to one, so every total is an integer.
    sums = (
        partial_counts.groupBy("place").agg(rint(F.sum("hits")).alias("hits")).toArrow()
    )
    totals = np.full(len(cues) + 1, 1e-9)
    totals[sums["place"].to_numpy()] = sums["hits"].to_numpy()
    return totals[:-1], totals[-1]


def _count_hits(
    batches: Iterable[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the weighted hits per cue. The extra index ``len(cues)`` holds the weighted number of texts."""
    finder = CueFinder(cues)
    totals = np.zeros(len(cues) + 1)
    for batch in batches:
        weights = batch["weight"].to_numpy()
        finder.add_hits(totals, batch["text"], weights)
        totals[-1] += weights.sum()
    indices = np.flatnonzero(totals)
    yield pa.record_batch({"place": indices, "hits": totals[indices]})


def _features(texts: pa.Array, finder: CueFinder) -> SparseMatrix:
    entries, cues = [], finder.cues
    for text_slice in iter_text_slices(texts):
        hits, lengths = finder.hits(split_terms(texts[text_slice]))
        rows = np.arange(text_slice.start, text_slice.stop)
        entries.append((rows[hits.rows], hits.columns, hits.values))
        entries.append(
            (rows, np.full(len(rows), len(cues)), -np.log1p(lengths / _TYPICAL_TERMS))
        )
        entries.append((rows, np.full(len(rows), len(cues) + 1), np.ones(len(rows))))
    return SparseMatrix(
        *map(np.concatenate, zip(*entries)), (len(texts), len(cues) + 2)
    )
