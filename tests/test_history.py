"""Exam history and completed exams: against SQL, plain lookups and repeated merges."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import curate as C
from cohortlab.operators import history as H
from cohortlab.operators.gaps import fill_gaps
from cohortlab.plans import csv_jobs, profiling
from cohortlab.session import fresh_dir
from tests.conftest import assert_same_rows

START = datetime(2024, 1, 1)
DELIVERY = "exam_id int, revision int, ingested_at timestamp, chol int"


def _deliveries():
    """Made-up deliveries: repeats, corrections, older revisions after newer ones, and several at the same time."""
    draw = random.Random(4)
    keys = [(draw.randrange(12), draw.randrange(4), START + timedelta(days=draw.randrange(9))) for _ in range(150)]
    return [(*key, None if sum(key[:2]) % 5 == 0 else 200 + key[0] + key[1]) for key in keys]


@pytest.mark.parametrize("place", ["small", "odd"])
def test_history_equals_sql(spark, request, place):
    root = request.getfixturevalue(place)
    history = profiling.exam_history(spark, root)
    assert_same_rows(history, profiling.EXAM_HISTORY_SQL, root)
    current = profiling.curate_exams(spark, root).drop("site_norm")
    still = H.deliveries_of(history.where("valid_to is null")).select(current.columns)
    assert still.exceptAll(current).isEmpty() and current.exceptAll(still).isEmpty()


def test_past_versions_are_those_current_then(spark):
    rows = _deliveries()
    history = H.version_history(spark.createDataFrame(rows, DELIVERY))
    for day in range(-1, 10):
        moment = START + timedelta(days=day)
        then = {}
        for exam, revision, at, chol in rows:
            if at <= moment:
                then[exam] = max(then.get(exam, (-1,)), (revision, at, chol or 0))
        got = {r.exam_id: (r.revision, r.valid_from, r.chol or 0) for r in H.versions_at(history, moment).collect()}
        assert got == then


def test_history_does_not_depend_on_batches(spark):
    rows = _deliveries()
    whole = sorted(map(str, H.version_history(spark.createDataFrame(rows, DELIVERY)).collect()))
    path = fresh_dir(spark, "history")
    for batch in ([], rows[100:], rows[:60], rows[60:100], rows[60:100]):
        table = C.merge_deliveries(spark, spark.createDataFrame(batch, DELIVERY), path, H.version_history, H.deliveries_of)
    assert sorted(map(str, table.collect())) == whole
    assert sorted(map(str, C.curated_table(spark, path).select(table.columns).collect())) == whole


def test_gaps_take_the_latest_earlier_value(spark):
    day = lambda n: START + timedelta(days=n)
    rows = [(1, 1, day(0), 200, 1.5), (1, 2, day(1), 0, None), (1, 3, day(1), 260, None), (1, 4, day(2), None, 0.0), (1, 5, day(1), 240, None),
            (2, 6, day(0), None, None), (2, 7, day(5), 0, 3.0)]
    df = spark.createDataFrame(rows, "p int, e int, t timestamp, chol int, oldpeak double").withColumn("none", F.lit(None).cast("int"))
    got = {r.e: tuple(r)[3:] for r in fill_gaps(df, ["chol", "oldpeak", "none"], ["chol"], "p", "e", "t").collect()}
    # Exam 4 takes the value of exam 5, the greatest of its day; medians are 240 and 1.5.
    assert got == {1: (200, 1.5, None, 0, 0), 2: (200, 1.5, None, 2, 0), 3: (260, 1.5, None, 1, 0), 4: (240, 0.0, None, 1, 0),
                   5: (240, 1.5, None, 1, 0), 6: (240, 1.5, None, 0, 2), 7: (240, 3.0, None, 0, 1)}


@pytest.mark.parametrize("place", ["small", "odd"])
def test_incomplete_exams_are_scored(spark, request, place):
    root = request.getfixturevalue(place)
    out = fresh_dir(spark, "train")
    csv_jobs.train_on_csv_extracts(spark, root, out_dir=out)
    scored = csv_jobs.score_incomplete_exams(spark, root, f"{out}/model")
    assert_same_rows(scored.drop("prediction"), csv_jobs.COMPLETED_EXAMS_SQL, root)
    assert scored.where("prediction is null").isEmpty()
    assert scored.groupBy(*P.FEATURES).agg(F.count_distinct("prediction").alias("n")).where("n > 1").isEmpty()
    complete = csv_jobs.score_with_saved_model(spark, root, f"{out}/model").select("exam_id", F.col("prediction").alias("plain"))
    same = scored.where("n_carried + n_median = 0").join(complete, "exam_id")
    assert same.count() > 0 and same.where("not prediction <=> plain").isEmpty()
