"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a linear function of its surface and hashed word features. Document A is
preferred to document B with probability ``sigmoid(strength_a - strength_b)``. Weights are learned
from preference pairs by minimizing logistic loss on the feature differences. Strengths are only
relative, so the filtering threshold is a quantile of the strengths across the whole corpus.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, xxhash64

from graphlift.llm import arrays
from graphlift.llm.frames import sample_labelled_docs
from graphlift.llm.logistic import fit_logistic, fit_pairwise, sigmoid
from graphlift.llm.quality_features import (
    N_FEATURES,
    N_SURFACE,
    has_words,
    text_features,
)

MAX_EXAMPLES = 20_000
MAX_PAIRS = 100_000
# Score of a document whose strength equals the threshold.
PASS_SCORE = 0.3

# Strengths are clipped to this limit and binned at a fixed width, which bounds the histogram size.
_STRENGTH_LIMIT, _STEPS_PER_UNIT = 256.0, 64
_RANKING_RIDGE, _CALIBRATION_RIDGE = 1.0, 0.01


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model with feature ``weights`` and the training feature mean, ``centre``.

    For models fitted on labels, ``calibration`` holds the intercept and slope that map a strength
    to the log odds that a document is high quality.
    """

    weights: np.ndarray
    centre: np.ndarray
    calibration: tuple[float, float] | None = None

    def strength(self, text: Column | str) -> Column:
        """Compute the strength of each full text. Null or blank texts get the minimum strength.

        A task needs about 20 times the size of its longest text in memory.
        """
        return arrays.map_texts(self._strength_block, "double", text)

    def _strength_block(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._strengths(text_features(texts)))

    def _strengths(self, features: np.ndarray) -> np.ndarray:
        strengths = ((features - self.centre) * self.weights).sum(axis=1)
        strengths[~has_words(features)] = -np.inf
        return strengths.clip(-_STRENGTH_LIMIT, _STRENGTH_LIMIT)


def fit_preferences(pairs: DataFrame, max_pairs: int = MAX_PAIRS) -> QualityRanker:
    """Fit a ranker on up to ``max_pairs`` hash-sampled pairs of ``better`` and ``worse`` texts.

    Null texts are treated as empty, and duplicate pairs add weight. With no pairs, all strengths
    are equal. Each pair sends 2 kB of features to the driver, regardless of text length.
    """
    pair_features = pairs.select(
        _extract_features("better").alias("better"),
        _extract_features("worse").alias("worse"),
    )
    sample = (
        pair_features.orderBy(xxhash64("better", "worse")).limit(max_pairs).toArrow()
    )
    features = np.vstack(
        (_to_feature_matrix(sample["better"]), _to_feature_matrix(sample["worse"]))
    )
    return _fit_bradley_terry(
        features, *np.arange(len(features)).reshape(2, len(sample))
    )


def fit_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_pairs: int = MAX_PAIRS,
) -> QualityRanker:
    """Fit a ranker on 0/1 ``quality`` labels, joined to the documents' ``text`` on ``doc_id``.

    Samples up to ``max_examples`` labelled documents and draws up to ``max_pairs`` random
    positive-negative pairs. Null, unmatched and conflicting labels are ignored, and duplicate rows
    count once. If either class is missing, all strengths are equal.
    """
    examples = sample_labelled_docs(docs, labels, "quality", max_examples)
    sample = examples.select(
        "doc_id", "label", _extract_features("text").alias("features")
    ).toArrow()
    sample = sample.sort_by("doc_id")
    features = _to_feature_matrix(sample["features"])
    targets = sample["label"].to_numpy()
    positives = np.flatnonzero(targets == 1)
    negatives = np.flatnonzero(targets == 0)
    n_pairs = min(max_pairs, len(positives) * len(negatives))
    rng = np.random.default_rng(0)
    ranker = _fit_bradley_terry(
        features, rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs)
    )
    if not n_pairs:
        return ranker
    design_matrix = np.column_stack(
        (np.ones(len(features)), ranker._strengths(features))
    )
    return replace(
        ranker,
        calibration=tuple(fit_logistic(design_matrix, targets, _CALIBRATION_RIDGE)),
    )


def quantile_threshold(
    scored: DataFrame, ranker: QualityRanker, drop_fraction: float | None = None
) -> float:
    """Return the ``strength`` threshold that drops ``drop_fraction`` of rows, as ties allow.

    The fraction defaults to the ranker's calibrated estimate of the low-quality rate, or zero if it
    is uncalibrated. Ties are never split, texts without words always fall below the threshold, and
    the threshold lies midway between the neighbouring bins. Returns 0 for empty input.
    """
    bin_index = floor(col("strength") * _STEPS_PER_UNIT).alias("step")
    histogram = scored.groupBy(bin_index).count().dropna().toArrow().sort_by("step")
    lower = histogram["step"].to_numpy() / _STEPS_PER_UNIT
    counts = histogram["count"].to_numpy()
    if not len(counts):
        return 0.0
    upper = lower + 1 / _STEPS_PER_UNIT
    if drop_fraction is None and ranker.calibration:
        intercept, slope = ranker.calibration
        drop_fraction = np.average(
            sigmoid(-intercept - slope * (lower + upper) / 2), weights=counts
        )
    cdf = arrays.sizes_to_offsets(counts) / counts.sum()
    split_index = max(
        int(np.abs(cdf - (drop_fraction or 0)).argmin()),
        int(lower[0] <= -_STRENGTH_LIMIT),
    )
    return (
        float(
            np.append(lower[0] - 2, upper)[split_index]
            + np.append(lower, upper[-1] + 2)[split_index]
        )
        / 2
    )


def quality_score(strength: Column, threshold: float) -> Column:
    """Map a strength to a score between 0 and 1, where ``threshold`` maps to ``PASS_SCORE``."""
    return 1 / (1 + exp(threshold - strength + math.log(1 / PASS_SCORE - 1)))


def filter_by_quality(
    docs: DataFrame, ranker: QualityRanker, drop_fraction: float | None = None
) -> DataFrame:
    """Keep rows whose ``text`` meets the corpus :func:`quantile_threshold`, with all columns.

    Texts are scored twice, once for the threshold and once for the filter, to avoid shuffling them.
    """
    strength = ranker.strength("text")
    threshold = quantile_threshold(
        docs.select(strength.alias("strength")), ranker, drop_fraction
    )
    return docs.filter(strength >= threshold)


def _extract_features(text_col: str) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        return arrays.matrix_to_list_array(text_features(texts))

    return arrays.map_texts(featurize, "array<float>", text_col)


def _to_feature_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)


def _fit_bradley_terry(
    features: np.ndarray, better: np.ndarray, worse: np.ndarray
) -> QualityRanker:
    """Fit a ranker on preference pairs, given as row indices into ``features``."""
    if not len(better):
        return QualityRanker(np.zeros(N_FEATURES), np.zeros(N_FEATURES))
    pair_counts = np.bincount(np.append(better, worse), minlength=len(features))
    # Word features can memorize examples. Scale them so reuse across pairs adds no extra evidence.
    scale = np.full(N_FEATURES, math.sqrt(max(1, pair_counts.mean())))
    surface = features[:, :N_SURFACE].astype(float)
    # Floor the scale so features with low training variance do not get huge weights.
    mean_squared_diff = np.square(surface[better] - surface[worse]).mean(axis=0)
    scale[:N_SURFACE] = np.sqrt(mean_squared_diff).clip(min=0.05)
    weights = fit_pairwise(features / scale, better, worse, _RANKING_RIDGE)
    return QualityRanker(weights / scale, pair_counts @ features / pair_counts.sum())
