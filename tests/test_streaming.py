"""Streaming jobs on small made-up deliveries: order, repeats, restarts and late headers."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators.curate import current_exams
from cohortlab.plans.extracts import DECIMAL_COLUMNS
from cohortlab.sources import extracts as X
from cohortlab.streaming import jobs as J
from cohortlab.streaming import upsert as U

BASE = datetime.datetime(2024, 3, 1, 8, 0)
EXAM_SCHEMA = "exam_id long, revision int, ingested_at timestamp, site_code string, target int, chol int"
LINE_SCHEMA = "line_id long, file_name string, line_no int, line string, landed_at timestamp"


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def test_curate_stream_is_order_free_idempotent_and_restartable(spark, tmp_path):
    # Made-up deliveries: exam 1 is corrected, and the correction arrives before an older copy.
    batches = [
        [(1, 2, BASE + datetime.timedelta(days=3), "cln108", 1, 250), (2, 1, BASE, "CLN-101", 0, 200)],
        [(1, 1, BASE + datetime.timedelta(days=1), "CLN-108", 0, 240), (3, 1, BASE, None, None, 0)],
        [(2, 1, BASE, "CLN-101", 0, 200)],
    ]
    landing, paths = str(tmp_path / "landing"), J.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "tables"))
    schema = spark.createDataFrame([], EXAM_SCHEMA).schema
    _land(spark, batches[0], EXAM_SCHEMA, f"{landing}/b0")
    J.curate_stream(spark, f"{landing}/*", schema, paths)
    for i, rows in enumerate(batches[1:], start=1):
        _land(spark, rows, EXAM_SCHEMA, f"{landing}/b{i}")
    J.curate_stream(spark, f"{landing}/*", schema, paths)
    got = {r.exam_id: (r.revision, r.chol, r.site_norm) for r in J.curated_exams(spark, paths).collect()}
    everything = spark.createDataFrame([r for b in batches for r in b], EXAM_SCHEMA)
    want = {r.exam_id: (r.revision, r.chol) for r in current_exams(everything).collect()}
    assert {k: v[:2] for k, v in got.items()} == want
    assert got[1][2] == "CLN-108" and got[3][2] is None
    assert not (tmp_path / "ck" / "state").exists()
    snapshot = U.compact(spark, paths.table("curated_exams"), str(tmp_path / "snapshot"), J.EXAM_KEY,
                         J.EXAM_VERSION)
    assert {r.exam_id: (r.revision, r.chol) for r in spark.read.parquet(snapshot).collect()} == want


def test_outcome_counts_follow_corrections(spark, tmp_path):
    # Made-up deliveries: exam 1 moves from target 0 to target 1 in a later batch.
    landing, paths = str(tmp_path / "landing"), J.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "tables"))
    schema = spark.createDataFrame([], EXAM_SCHEMA).schema
    _land(spark, [(1, 1, BASE, "CLN-101", 0, 200), (2, 1, BASE, "CLN-101", 0, 210)], EXAM_SCHEMA, f"{landing}/b0")
    _land(spark, [(1, 2, BASE + datetime.timedelta(days=1), "CLN-101", 1, 200)], EXAM_SCHEMA, f"{landing}/b1")
    J.outcome_count_stream(spark, f"{landing}/*", schema, paths)
    got = {(r.site, r.target): r.n for r in J.outcome_counts(spark, paths).collect()}
    assert got == {("CLN-101", 0): 1, ("CLN-101", 1): 1}


def test_extract_stream_waits_for_a_late_header(spark, tmp_path):
    # Made-up extract lines; the header of file f lands in a later batch than two of its data lines.
    header = ",".join(P.MEASURES)
    good = "52,1,2,131,248,0,1,163,0,1.4,2,1,2,1"
    f = "landing/cln-101/2024-03-01/f.csv"
    lines = [(1, f, 2, good, BASE), (2, f, 3, good.replace("248", "NA"), BASE),
             (3, f, 1, header, BASE + datetime.timedelta(minutes=1)), (4, f, 4, good, BASE)]
    landing, paths = str(tmp_path / "landing"), J.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "tables"))
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    _land(spark, lines[:2], LINE_SCHEMA, f"{landing}/b0")
    _land(spark, lines[2:], LINE_SCHEMA, f"{landing}/b1")
    J.extract_stream(spark, f"{landing}/*", schema, paths)
    typed = sorted((r.file_name, r.line_no) for r in J.streamed_measurements(spark, paths).collect())
    rejected = [(r.line_no, r.reason) for r in J.streamed_rejects(spark, paths).collect()]
    batch = X.classify_lines(spark.createDataFrame(lines, LINE_SCHEMA), P.MEASURES, DECIMAL_COLUMNS)
    assert typed == sorted((r.file_name, r.line_no) for r in X.accepted_rows(batch, P.MEASURES).collect())
    assert typed == [(f, 2), (f, 4)] and rejected == [(3, "bad_value")]


def test_each_line_is_classified_once(spark, tmp_path, monkeypatch):
    # Made-up extract lines: a repeated one, an empty one and, in file g, no valid header.
    lines = [(1, "f", 1, ",".join(P.MEASURES), BASE), (2, "f", 2, "52,1,2,131,248,0,1,163,0,1.4,2,1,2,1", BASE),
             (3, "f", 2, "52,1,2,131,248,0,1,163,0,1.4,2,1,2,1", BASE), (4, "f", 3, "", BASE), (5, "f", 4, "52,1", BASE),
             (6, "g", 1, "age", BASE), (7, "g", 2, None, BASE), (8, None, 2, "52,1", BASE)]
    landing, paths = str(tmp_path / "landing"), J.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "tables"))
    _land(spark, lines, LINE_SCHEMA, f"{landing}/b0")
    kept = []
    for name in ("accepted_rows", "rejected_rows"):
        def spy(classified, *columns, real=getattr(X, name)):
            kept.append(classified.storageLevel.useDisk)
            return real(classified, *columns)
        monkeypatch.setattr(X, name, spy)
    J.extract_stream(spark, f"{landing}/*", spark.createDataFrame([], LINE_SCHEMA).schema, paths)
    assert kept == [True, True] and spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert [(r.file_name, r.line_no) for r in J.streamed_measurements(spark, paths).collect()] == [("f", 2), ("f", 2)]
    rejected = {(r.file_name, r.line_no, r.reason) for r in J.streamed_rejects(spark, paths).collect()}
    assert rejected == {("f", 4, "field_count"), ("g", 1, "bad_header"), ("g", 2, "bad_header"), (None, 2, "bad_header")}


def test_stream_scores_keep_the_current_version(spark, tmp_path):
    # A made-up one-split tree and two versions of one exam arriving newest first.
    trees = spark.createDataFrame(
        [(7, 0, "chol", 220.0, 1, 2, None), (7, 1, None, None, None, None, 0), (7, 2, None, None, None, None, 1)],
        "model_id long, node_id int, feature string, threshold double, left_id int, right_id int, leaf_class int")
    values = {"age": 50, "sex": 1, "cp": 0, "trestbps": 120, "fbs": 0, "restecg": 0, "thalach": 150,
              "exang": 0, "oldpeak": 1.0, "slope": 0, "ca": 0, "thal": 2}
    fields = ", ".join(f"{c} {'double' if c == 'oldpeak' else 'int'}" for c in P.FEATURES)
    schema = f"exam_id long, revision int, ingested_at timestamp, {fields}"

    def version(revision, when, chol):
        return (1, revision, when, *[chol if c == "chol" else values[c] for c in P.FEATURES])

    landing, paths = str(tmp_path / "landing"), J.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "tables"))
    newest = spark.createDataFrame([version(2, BASE + datetime.timedelta(days=2), 230)], schema)
    newest.write.parquet(f"{landing}/b0")
    spark.createDataFrame([version(1, BASE, 200)], schema).write.parquet(f"{landing}/b1")
    J.score_stream(spark, f"{landing}/*", newest.schema, trees, paths)
    got = [(r.exam_id, r.model_id, r.prediction) for r in J.stream_scores(spark, paths).collect()]
    assert got == [(1, 7, 1.0)]


def test_daily_counts_emit_closed_days_with_distinct_exams(spark, tmp_path):
    # Made-up deliveries over three days; exam 2 is delivered twice and corrected once.
    def at(day, hour):
        return BASE.replace(hour=0) + datetime.timedelta(days=day, hours=hour)

    schema = "exam_id long, revision int, ingested_at timestamp, exam_ts timestamp, site_code string"
    batches = [
        [(1, 1, at(0, 9), at(0, 8), "CLN-101"), (2, 1, at(0, 10), at(0, 9), "cln101")],
        [(2, 1, at(1, 1), at(0, 9), "CLN-101"), (3, 1, at(1, 9), at(1, 8), "CLN-102")],
        [(2, 2, at(2, 9), at(0, 9), "CLN-101"), (4, 1, at(2, 9), at(2, 8), "CLN-101")],
    ]
    landing, paths = str(tmp_path / "landing"), J.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "tables"))
    for i, rows in enumerate(batches):
        _land(spark, rows, schema, f"{landing}/b{i}")
    J.daily_site_count_stream(spark, f"{landing}/*", spark.createDataFrame([], schema).schema, paths,
                              lateness="1 hour")
    got = {(r.site, r.day): r.n for r in J.daily_site_counts(spark, paths).collect()}
    day = BASE.date()
    assert got == {("CLN-101", day): 2, ("CLN-102", day + datetime.timedelta(days=1)): 1}


def test_daily_counts_do_not_depend_on_stops(spark, tmp_path):
    # Made-up deliveries, some late, repeated or dated after their arrival.
    draw = random.Random(5)
    rows = []
    for k in range(300):
        arrived = BASE + datetime.timedelta(hours=k)
        exam_ts = arrived - datetime.timedelta(hours=draw.choice([-30, 0, 5, 20, 48, 49, 90]))
        rows.append((draw.randrange(80), 1, arrived, exam_ts, draw.choice(["CLN-101", "cln102", None])))
    schema = "exam_id long, revision int, ingested_at timestamp, exam_ts timestamp, site_code string"
    results = []
    for name, cuts in (("whole", [0, 300]), ("parts", [0, 40, 41, 170, 300])):
        landing, paths = str(tmp_path / name), J.StreamPaths(str(tmp_path / f"{name}-ck"), str(tmp_path / f"{name}-tables"))
        for start, end in zip(cuts, cuts[1:]):
            _land(spark, rows[start:end], schema, f"{landing}/b{start}")
            J.daily_site_count_stream(spark, f"{landing}/*", spark.createDataFrame([], schema).schema, paths, lateness="2 days")
        results.append(sorted(map(str, J.daily_site_counts(spark, paths).collect())))
    assert results[0] == results[1] and len(results[0]) > 10


def test_lines_without_header_are_listed_after_a_crash(spark, tmp_path, monkeypatch):
    # A made-up data line whose file never brings a header.
    landing, paths = str(tmp_path / "landing"), J.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "tables"))
    _land(spark, [(1, "f.csv", 2, "52,1", BASE)], LINE_SCHEMA, f"{landing}/b0")
    schema = spark.createDataFrame([], LINE_SCHEMA).schema
    with monkeypatch.context() as broken:
        broken.setattr(X, "rejected_rows", lambda lines: 1 / 0)
        with pytest.raises(Exception):
            J.extract_stream(spark, f"{landing}/*", schema, paths)
    for _ in range(2):
        J.extract_stream(spark, f"{landing}/*", schema, paths)
        assert [(r.line_no, r.reason) for r in J.streamed_rejects(spark, paths).collect()] == [(2, "bad_header")]


def test_outcome_counts_are_written(spark, tmp_path):
    landing, tables = str(tmp_path / "landing"), str(tmp_path / "tables")
    _land(spark, [(1, 1, BASE, "CLN-101", 0, 200), (2, 1, BASE, "CLN-101", 0, 210)], EXAM_SCHEMA, f"{landing}/b0")
    for _ in range(2):
        assert J.run_stream_job(spark, "outcome_counts", f"{landing}/*", tables, str(tmp_path / "ck")) == 1
    assert [tuple(r) for r in spark.read.parquet(f"{tables}/result").collect()] == [("CLN-101", 0, 2)]


def test_results_are_counted_as_they_are_written(spark, tmp_path, monkeypatch):
    # Made-up deliveries: none at first, then two exams, one of them twice.
    landing, ends = str(tmp_path / "landing"), (str(tmp_path / "tables"), str(tmp_path / "ck"))
    monkeypatch.setattr(type(spark.range(1)), "count", lambda table: pytest.fail("the result is read again"))
    for i, rows in enumerate(([], [(1, 1, BASE, None, 0, 200), (1, 1, BASE, None, 0, 200), (2, 1, BASE, "CLN-101", None, 0)])):
        _land(spark, rows, EXAM_SCHEMA, f"{landing}/b{i}")
        assert J.run_stream_job(spark, "curate_exams", f"{landing}/*", *ends) == (0, 2)[i]


def test_each_silence_is_reported_once(spark, tmp_path):
    # Made-up deliveries by day: clinic 101 pauses for exactly 14 days, then longer; 102 stops for good; 103 never delivers.
    days = [(0, "CLN-101"), (1, " cln102"), (14, "CLN-101"), (15, "CLN-999"), (16, None), (28.5, "CLN-101"), (29, "CLN-101"), (40, "elsewhere"),
            (43, "elsewhere"), (43.1, None), (50, None), (60, "CLN-101")]
    rows = [(k, 1, BASE + datetime.timedelta(days=day), site, 0, 0) for k, (day, site) in enumerate(days)]
    sites = spark.createDataFrame([("CLN-101",), ("CLN-102",), ("CLN-103",)], "site_code string")
    schema = spark.createDataFrame([], EXAM_SCHEMA).schema
    want = [("CLN-101", 14), ("CLN-101", 29), ("CLN-102", 1)]
    for name, cuts in (("whole", [0, 12]), ("parts", [0, 2, 4, 5, 8, 10, 11, 12])):
        landing, paths = str(tmp_path / name), J.StreamPaths(str(tmp_path / f"{name}-ck"), str(tmp_path / f"{name}-tables"))
        for start, end in zip(cuts, cuts[1:]):
            _land(spark, rows[start:end], EXAM_SCHEMA, f"{landing}/b{start}")
            J.silent_site_stream(spark, f"{landing}/*", schema, sites, paths)
            found = sorted((r.site_code, (r.last_delivery - BASE).days) for r in J.silent_sites(spark, paths).collect())
            # Certain silences are known at once, before the clinic's next delivery.
            assert found == [w for w in want if days[end - 1][0] - w[1] > 14]


def test_no_deliveries_no_silence(spark, tmp_path):
    sites, paths = spark.createDataFrame([("CLN-101",)], "site_code string"), J.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "tables"))
    _land(spark, [], EXAM_SCHEMA, str(tmp_path / "landing/b0"))
    J.silent_site_stream(spark, f"{tmp_path}/landing/*", spark.createDataFrame([], EXAM_SCHEMA).schema, sites, paths)
    assert J.silent_sites(spark, paths).isEmpty()


def test_compaction_counts_differing_rows(spark, tmp_path):
    # Made-up deliveries; the other source lacks exam 3, repeats exam 1 and has another value for exam 2.
    rows = [(1, 1, BASE, "CLN-101", 0, 200), (2, 1, BASE, "CLN-101", None, 210), (3, 1, BASE, None, 1, 220)]
    paths = J.StreamPaths(str(tmp_path / "ck"), str(tmp_path / "tables"))
    table = spark.createDataFrame(rows, EXAM_SCHEMA)
    table.write.parquet(f"{paths.table('curated_exams')}/batch_id=0")
    assert J.compact_curated(spark, paths, str(tmp_path / "same"), table).count() == 3
    other = spark.createDataFrame([rows[0], rows[0], (*rows[1][:5], 211)], EXAM_SCHEMA)
    with pytest.raises(ValueError, match="^4 rows"):
        J.compact_curated(spark, paths, str(tmp_path / "other"), other)


def test_snapshot_is_compared_where_curated_exams_lie(spark):
    # Made-up exams, among them one without a clinic and an older version.
    rows = [(1, 1, BASE, "CLN-101", 0, 200), (1, 2, BASE, "CLN-101", 1, 200), (2, 1, BASE, None, None, 210)]
    deliveries = spark.createDataFrame(rows, EXAM_SCHEMA)
    snapshot, current = spark.createDataFrame(rows[1:], EXAM_SCHEMA), current_exams(deliveries)
    differing = J.differing_exams(snapshot, current)
    assert differing._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert differing.isEmpty()
    for other in (deliveries, current.union(current), current.limit(1), current.withColumn("site_code", F.lit("CLN-101"))):
        assert not J.differing_exams(snapshot, other).isEmpty()
