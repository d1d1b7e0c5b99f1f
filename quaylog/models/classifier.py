"""A calibrated naive Bayes classifier over a message's word and metadata features.

Training takes two passes, regardless of the number of labels. The first counts feature-label
co-occurrences to compute each feature's weight of evidence. The second counts positive rows per
score bin and fits a logistic curve that maps scores to probabilities (Platt, 1999). Weights are
stored in a table and joined to the features, so the vocabulary is never truncated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylog.filesystem import literal
from quaylog.functions.text import or_empty
from quaylog.sinks.loads import replace_folder
from quaylog.sinks.parquet import parquet_writer
from quaylog.workspace import broadcast_if_fits, stored

# Pseudo-count of base-rate rows added to each feature, to shrink the weights of rare features.
PRIOR_ROWS = 100

_CALIBRATION_STEPS = 50


def word_features(text: Column) -> Column:
    """Extract distinct lowercase runs of letters. Digits are excluded to avoid memorising codes."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(or_empty(text)), F.lit(r"\p{L}+"), 0)
    )


@dataclass(frozen=True)
class Classifier:
    """A table of per-label feature weights, with each label's calibration slope and intercept."""

    weights: DataFrame
    curves: Mapping[str, tuple[float, float]]

    def with_probabilities(self, df: DataFrame, features: Column) -> DataFrame:
        """Add a predicted probability column for each label."""
        keyed_df = df.withColumns(_feature_set_columns(features))
        feature_sets = keyed_df.select("_digest", "_cues").distinct()
        scores_df = _score_feature_sets(feature_sets, self.weights, list(self.curves))
        probabilities = {
            label: 1 / (1 + F.exp(-slope * F.col(f"score_{label}") - intercept))
            for label, (slope, intercept) in self.curves.items()
        }
        scored_df = keyed_df.join(scores_df, "_digest").withColumns(probabilities)
        return scored_df.select(*df.columns, *probabilities)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        slopes, intercepts = zip(*self.curves.values())
        curves = pa.table(
            {"label": list(self.curves), "slope": slopes, "intercept": intercepts}
        )

        def write(folder: str) -> None:
            parquet_writer(self.weights).save(f"{folder}/weights")
            parquet_writer(spark.createDataFrame(curves).coalesce(1)).save(
                f"{folder}/curves"
            )

        replace_folder(spark, path, write)


def load(spark: SparkSession, path: str) -> Classifier:
    """Load a saved model from `path`."""
    weights, curves = (
        spark.read.parquet(literal(f"{path}/{n}")) for n in ("weights", "curves")
    )
    return Classifier(
        weights, {label: (slope, bias) for label, slope, bias in curves.collect()}
    )


def train(df: DataFrame, features: Column, labels: Mapping[str, Column]) -> Classifier:
    """Train on the named boolean labels. Each row's features must be distinct and non-empty."""
    counts = {
        "rows": F.count("*"),
        **{f"with_{n}": F.count_if(col) for n, col in labels.items()},
    }
    count_exprs = (count.alias(name) for name, count in counts.items())
    feature_sets = stored(
        df.withColumns(_feature_set_columns(features))
        .groupBy("_digest", "_cues")
        .agg(*count_exprs)
    )
    total_exprs = [F.sum(name).alias(name) for name in counts]
    totals = feature_sets.agg(*total_exprs).fillna(0).first()

    def compute_weight(label: str) -> Column:
        base_rate = F.lit((totals[f"with_{label}"] + 1) / (totals.rows + 2))
        rate = (F.col(f"with_{label}") + PRIOR_ROWS * base_rate) / (
            F.col("rows") + PRIOR_ROWS
        )
        return (_logit(rate) - _logit(base_rate)).alias(f"weight_{label}")

    counts_df = (
        feature_sets.withColumn("cue", F.explode("_cues"))
        .groupBy("cue")
        .agg(*total_exprs)
    )
    weights = stored(counts_df.select("cue", *map(compute_weight, labels)))

    # Score bins are 0.01 wide near zero and widen proportionally beyond 1 to limit the bin count.
    outcomes = (
        F.struct(
            F.lit(name).alias("label"),
            F.sinh(F.rint(F.asinh(f"score_{name}") * 100) / 100).alias("score"),
            F.col(f"with_{name}").alias("positive"),
        )
        for name in labels
    )
    scored_df = _score_feature_sets(feature_sets, weights, list(labels)).select(
        "rows", F.inline(F.array(*outcomes))
    )
    sum_exprs = F.sum("rows").alias("rows"), F.sum("positive").alias("positive")
    bins = (
        scored_df.groupBy("label", "score").agg(*sum_exprs).toArrow().sort_by("score")
    )
    return Classifier(
        weights,
        {
            n: _fit_calibration_curve(bins.filter(pc.field("label") == n))
            for n in labels
        },
    )


def _feature_set_columns(features: Column) -> dict[str, Column]:
    return {"_cues": features, "_digest": F.md5(F.to_json(features))}


def _score_feature_sets(
    df: DataFrame, weights: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Sum the weights per feature set and label, damped to account for correlated features."""
    keys = df.drop("_cues").columns
    features_df = df.select(*keys, F.explode_outer("_cues").alias("cue"))
    damping = F.sqrt(F.count("cue") + 1)
    scores = (
        (F.zeroifnull(F.sum(f"weight_{n}")) / damping).alias(f"score_{n}")
        for n in labels
    )
    return (
        features_df.join(broadcast_if_fits(weights), "cue", "left")
        .groupBy(*keys)
        .agg(*scores)
    )


def area_under_roc(df: DataFrame, probability: str, label: Column) -> float | None:
    """Compute ROC AUC: the probability that a positive row scores higher than a negative row.

    Probabilities are rounded to four decimals. Returns None unless both classes are present.
    """
    grouped = df.filter(label.isNotNull()).groupBy(
        F.rint(F.col(probability) * 1e4).alias("step")
    )
    count_exprs = F.count("*").alias("rows"), F.count_if(label).alias("positive")
    bins = grouped.agg(*count_exprs).toArrow().sort_by("step")
    positive = bins["positive"].to_numpy().astype(float)
    negative = bins["rows"].to_numpy() - positive
    num_pairs = positive.sum() * negative.sum()
    return (
        float(positive @ (negative.cumsum() - negative / 2) / num_pairs)
        if num_pairs
        else None
    )


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _fit_calibration_curve(bins: pa.Table) -> tuple[float, float]:
    """Fit the logistic slope and intercept with Newton's method.

    L2 regularisation keeps them finite on separable or single-class data.
    """
    scores, counts, positive = (
        bins[name].to_numpy() for name in ("score", "rows", "positive")
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    params = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = (1 + np.tanh(inputs @ params / 2)) / 2
        hessian = inputs.T @ (
            inputs * (counts * probs * (1 - probs))[:, None]
        ) + np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (positive - counts * probs) - params)
        params += step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])
