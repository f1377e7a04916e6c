"""Stored predictions of deployed models: collapsing re-scorings and joining labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.keys import month_start, safe_ratio

SCORE_FIELDS = ["scored_at", "pred_id", "prediction", "prob_pos"]


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Per (exam_id, model_id): the latest scoring (then highest pred_id) and the number of scorings.

    A struct maximum compares ``scored_at`` first, then ``pred_id``; as an
    aggregate it combines map-side, so an exam scored very often is collapsed
    before the shuffle.
    """
    return predictions.groupBy("exam_id", "model_id").agg(
        F.max(F.struct(*SCORE_FIELDS)).alias("_latest"), F.count(F.lit(1)).alias("n_scorings")) \
        .select("exam_id", "model_id", "_latest.pred_id", "_latest.scored_at", "_latest.prediction",
                "_latest.prob_pos", "n_scorings")


def with_labels(latest: DataFrame, current: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each collapsed prediction with the current label of its exam (null when unknown)."""
    labels = current.select("exam_id", F.col("target").alias("target"), *(extra or []))
    return latest.join(labels, "exam_id", "left")


def drift(predictions: DataFrame) -> DataFrame:
    """Per model and scoring month: rows, positive-prediction rate and mean probability."""
    return predictions.groupBy("model_id", month_start("scored_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        safe_ratio(F.count_if(F.col("prediction") == 1), F.count("prediction")).alias("positive_rate"),
        F.avg("prob_pos").alias("mean_prob"))
