"""Risk patterns, follow-up and models judged as early warnings: against SQL, hand-worked cases and plain resampling."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.asof import latest_before
from cohortlab.operators.metrics import metric_intervals
from cohortlab.operators.risk import adjusted_odds_ratios, time_to_outcome
from cohortlab.plans import outlook
from tests.conftest import assert_same_rows

START = datetime(2024, 1, 1)


@pytest.mark.parametrize("place", ["small", "odd"])
@pytest.mark.parametrize("query, sql", [(outlook.metrics_as_known, outlook.METRICS_AS_KNOWN_SQL), (outlook.risk_patterns, outlook.RISK_PATTERNS_SQL),
                                        (outlook.time_to_disease, outlook.TIME_TO_DISEASE_SQL)], ids=["known", "patterns", "time"])
def test_equals_sql(spark, request, place, query, sql):
    root = request.getfixturevalue(place)
    assert_same_rows(query(spark, root), sql, root)


def test_latest_reading_before_an_event(spark):
    draw = random.Random(2)
    readings = [(draw.randrange(4), draw.randrange(6), START + timedelta(hours=draw.randrange(30)), (k, draw.random())) for k in range(300)]
    events = [(draw.randrange(5), item, START + timedelta(hours=draw.randrange(-1, 31))) for item in range(6) for _ in range(20)]
    expected = []
    for key, item, at in events:
        before = [(r[2], r[3]) for r in readings if r[0] == key and r[1] != item and r[2] <= at]
        expected.append((key, item, at, max(before)[1] if before else None))
    found = latest_before(spark.createDataFrame(events, "key int, item int, at timestamp"),
                          spark.createDataFrame(readings, "key int, item int, at timestamp, reading struct<id:int,value:double>"), ["key"])
    assert sorted((r.key, r.item, r["at"], r.reading and tuple(r.reading)) for r in found.collect()) == sorted(expected)


def test_intervals_cover_plain_resampling(spark):
    draw = random.Random(3)
    rows = [(7, unit, int(draw.random() < 0.4), float(draw.random() < 0.5)) for unit in range(60) for _ in range(draw.randint(1, 4))]
    df = spark.createDataFrame(rows, "model_id bigint, unit int, target int, prediction double")
    got = {r.metric: r for r in metric_intervals(df, "target", "prediction", "model_id", "unit").collect()}
    again = metric_intervals(df.repartition(5), "target", "prediction", "model_id", "unit").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got.values()))
    shares = []
    for _ in range(2000):
        units = draw.choices(range(60), k=60)
        picked = [r for u in units for r in rows if r[1] == u]
        shares.append(sum(r[2] == r[3] for r in picked) / len(picked))
    shares.sort()
    spread = (shares[1950] - shares[50]) / 4
    assert abs(got["accuracy"].lo - shares[50]) < spread / 2 and abs(got["accuracy"].hi - shares[1950]) < spread / 2
    assert got["accuracy"].n == len(rows)


def test_follow_up_by_hand(spark):
    day = lambda n: START + timedelta(days=n)
    rows = [(1, 1, day(0), 0), (1, 2, day(10), 1), (2, 3, day(0), 0), (2, 4, day(5), 0), (3, 5, day(1), 0), (3, 6, day(21), 1),
            (4, 7, day(0), 1), (4, 8, day(3), 0), (5, 9, day(2), 0), (6, 10, day(0), 0), (6, 11, day(20) - timedelta(seconds=1), 1)]
    df = spark.createDataFrame(rows, "p int, e int, t timestamp, y int")
    got = time_to_outcome(df, "p", "e", "t", "y", F.lit("all"), "band").orderBy("day").collect()
    assert [(r.day, r.n_at_risk, r.n_ill) for r in got] == [(10, 3, 1), (19, 2, 1), (20, 1, 1)]
    assert [round(r.share_free, 9) for r in got] == [round(2 / 3, 9), round(1 / 3, 9), 0]


def test_odds_ratio_of_a_two_by_two_table(spark):
    rows = [(1.0, 5, 1)] * 30 + [(1.0, 5, 0)] * 10 + [(0.0, 5, 1)] * 20 + [(0.0, 5, 0)] * 40
    got = {r.feature: r for r in adjusted_odds_ratios(spark.createDataFrame(rows, "x double, same int, y int"), ["x", "same"], "y").collect()}
    x, error = got["x"], math.sqrt(1 / 30 + 1 / 10 + 1 / 20 + 1 / 40)
    assert math.isclose(math.log(x.odds_ratio), x.sd * math.log(6), rel_tol=1e-6)
    assert math.isclose(math.log(x.hi), x.sd * (math.log(6) + 1.96 * error), rel_tol=1e-6)
    assert (got["same"].sd, got["same"].odds_ratio) == (0, None)


def test_adjusted_ratios_of_the_exams(spark, medium):
    rows = outlook.adjusted_risk_factors(spark, medium).collect()
    assert len(rows) == 13 and all(0 < r.lo <= r.odds_ratio <= r.hi for r in rows if r.sd)
