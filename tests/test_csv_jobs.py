"""Jobs on landed CSV files and folders of CSV files, classifier selection and the quarterly backtest."""

from __future__ import annotations

import datetime

from pyspark.sql import Observation
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators.curate import current_exams
from cohortlab.plans import csv_jobs, extracts, validation
from cohortlab.session import fresh_dir
from cohortlab.sources.extracts import read_csv_lines


def write_files(spark, root, folder):
    """The landed lines as real files; returns how many of them."""
    rows = spark.read.parquet(f"{root}/exam_csv_lines.parquet").orderBy("file_name", "line_no").collect()
    files = {}
    for r in rows:
        files.setdefault(r.file_name, []).append(r.line)
    for i, lines in enumerate(files.values()):
        (folder / f"part{i}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    return len(files)


def test_lines_are_numbered_across_splits(spark, tmp_path):
    expected = set()
    for name, size in (("a.csv", 5000), ("b.csv", 3)):
        (tmp_path / name).write_text("".join(f"{name} {i}\n" for i in range(1, size + 1)))
        expected |= {(i, f"{name} {i}") for i in range(1, size + 1)}
    held = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    got = {(r.line_no, r.line) for r in read_csv_lines(spark, str(tmp_path)).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", held)
    assert got == expected


def test_exploration_of_lines_and_of_files_agree(spark, small, tmp_path):
    write_files(spark, small, tmp_path)
    out = fresh_dir(spark, "explore")
    from_lines = csv_jobs.explore_csv_extracts(spark, small, out_dir=out).collect()
    from_files = csv_jobs.explore_csv_extracts(spark, small, csv_folder=str(tmp_path)).collect()
    assert sorted(map(str, from_lines)) == sorted(map(str, from_files))
    size = extracts.ingest_exam_extracts(spark, small).count()
    assert spark.read.parquet(f"{out}/row_count").first()[0] == size
    for column in [*P.CODED, "age"]:
        assert sum(r.n for r in from_lines if r.column_name == column) == size
    assert {r.label for r in from_lines if r.column_name == "sex" and r.code == 0} == {"Female"}
    assert {r.label for r in from_lines if r.column_name in ("ca", "thal", "age")} == {None}
    assert spark.read.parquet(f"{out}/quarantine").count() > 0 and spark.read.parquet(f"{out}/histograms").count() > 0


def test_training_on_files_and_scoring_with_the_saved_model(spark, small, tmp_path):
    write_files(spark, small, tmp_path)
    out = fresh_dir(spark, "train")
    metrics = {r.metric: r.value for r in csv_jobs.train_on_csv_extracts(spark, small, str(tmp_path), out).collect()}
    sizes = {r.side: r.n for r in spark.read.parquet(f"{out}/split_sizes").collect()}
    assert sum(metrics[m] for m in ("TP", "FP", "TN", "FN")) == sizes["test"] and len(metrics) == 7
    first, again = (sorted(map(tuple, csv_jobs.score_with_saved_model(spark, small, f"{out}/model").collect())) for _ in range(2))
    assert first == again and len({p for _, _, p in first}) <= 33
    exams = {r.exam_id: r for r in current_exams(spark.read.parquet(f"{small}/exams.parquet")).collect()}
    assert {i for i, _, _ in first} == set(exams)
    for exam, prediction, prob in first:
        missing = any(exams[exam][c] is None for c in P.FEATURES)
        assert (prediction is None) == (prob is None) == missing
        assert missing or prediction == float(prob > 0.5)


def test_classifier_selection(spark, small):
    # Once a query was observed, the session can't travel to executors with a fitted model.
    seen = Observation("seen")
    assert spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).count() == 3 and seen.get["n"] == 3
    out = fresh_dir(spark, "select")
    rows = validation.select_classifier(spark, small, out).collect()
    assert {(r.candidate, r.fold) for r in rows} == {(c, f) for c in validation.CANDIDATES for f in range(5)}
    assert all(r.tp + r.fp + r.tn + r.fn == r.n_valid for r in rows)
    assert len({r.n_fit + r.n_valid for r in rows}) == 1
    right = {c: sum(r.tp + r.tn for r in rows if r.candidate == c) for c in validation.CANDIDATES}
    chosen = {r.candidate for r in rows if r.chosen}
    assert chosen == {min(right, key=lambda c: (-right[c], c))}
    assert spark.read.parquet(f"{out}/test_counts").first().candidate in chosen


def test_folds_are_read_alone_and_in_equal_shares(spark, small):
    rows = validation.folded_exams(spark, small)
    assert {r.fold for r in rows.select("fold").distinct().collect()} == {validation.TEST_SIDE, *range(validation.FOLDS)}
    others = rows.filter(F.col("fold") != validation.TEST_SIDE).filter(F.col("fold") != 2)
    assert "PartitionFilters: [isnotnull(fold" in others._jdf.queryExecution().toString()
    shares = [r["count"] for r in others.groupBy(F.spark_partition_id()).count().collect()]
    assert len(shares) == spark.sparkContext.defaultParallelism and max(shares) < 1.5 * sum(shares) / len(shares)


def test_classifier_selection_without_exams(spark, small, tmp_path):
    spark.read.parquet(f"{small}/exams.parquet").limit(0).write.parquet(f"{tmp_path}/exams.parquet")
    assert validation.select_classifier(spark, str(tmp_path)).collect() == []


def test_backtest_by_quarter(spark, small):
    rows = sorted(validation.backtest_tree_quarterly(spark, small).collect())
    assert len(rows) >= 10 and all(r.tp + r.fp + r.tn + r.fn == r.n_test for r in rows)
    assert all(a.n_train <= b.n_train for a, b in zip(rows, rows[1:]))


def test_versions_known_at_each_quarter(spark):
    # Made-up deliveries: exam 1 is corrected twice, the higher correction arriving first; exam 2 comes late.
    day = lambda text: datetime.datetime.fromisoformat(f"{text}T12:00")
    rows = [(1, 1, day("2024-01-10"), day("2024-01-11")), (1, 3, day("2024-01-10"), day("2024-05-01")),
            (1, 2, day("2024-01-10"), day("2024-08-01")), (2, 1, day("2024-02-01"), day("2024-11-01")),
            (3, 1, None, day("2024-02-01"))]
    deliveries = spark.createDataFrame(rows, "exam_id long, revision int, exam_ts timestamp, ingested_at timestamp")
    versions = validation.versions_in_time(deliveries).collect()
    for month in (1, 4, 7, 10, 13):
        start = datetime.date(2024 + month // 13, month % 12, 1)
        known = deliveries.filter((F.col("exam_ts") < F.lit(start)) & (F.col("ingested_at") < F.lit(start)))
        got = {(r.exam_id, r.revision) for r in versions if r.known_after and r.known_after < start
               and not (r.replaced_after and r.replaced_after < start)}
        assert got == {(r.exam_id, r.revision) for r in current_exams(known).collect()}
    assert {(r.exam_id, r.revision) for r in versions if r.latest} == {(1, 3), (2, 1), (3, 1)}
