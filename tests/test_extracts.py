"""CSV extract loading against its SQL statement, plus hand-made dialect cases."""

from __future__ import annotations

import pytest

from cohortlab import presets as P
from cohortlab.plans import extracts as E
from cohortlab.sources import extracts as X

from .conftest import assert_same_rows

CASES = [
    (E.ingest_exam_extracts, E.INGEST_EXAM_EXTRACTS_SQL), (E.csv_line_rejects, E.CSV_LINE_REJECTS_SQL),
    (E.csv_file_summary, E.CSV_FILE_SUMMARY_SQL), (E.infer_extract_schema, E.INFER_EXTRACT_SCHEMA_SQL),
]

HEADER = ",".join(P.MEASURES)
GOOD = "52,1,2,131,248,0,1,163,0,1.4,2,1,2,1"


def _lines(spark, rows):
    data = [(i + 1, name, no, text) for i, (name, no, text) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, file_name string, line_no int, line string")


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, odd, query, sql):
    for root in (small, odd):
        assert_same_rows(query(spark, root), sql, root)


def test_dialect_cases(spark):
    # Made-up extract files and lines for the test.
    f = "landing/cln-101/2024-01-01/a.csv"
    shuffled = ",".join(reversed(P.MEASURES)).upper().replace(",", ", ")
    g = "landing/cln-102/2024-01-01/b.csv"
    rows = [(f, 1, "﻿" + HEADER + "\r"), (f, 2, GOOD + "\r"), (f, 3, " 52 ,1,2,131,248,0,1,163,0,1.4,2,1,2,1"),
            (f, 4, GOOD.replace("248", "248.0")), (f, 5, GOOD + ","), (f, 6, GOOD.replace("131", "NA")),
            (f, 7, ""), (f, 8, "# end of extract"), (f, 9, HEADER), (f, 10, GOOD.replace("1.4", "1,4")),
            (g, 1, shuffled), (g, 2, ",".join(reversed(GOOD.split(","))))]
    classified = X.classify_lines(_lines(spark, rows), P.MEASURES, ["oldpeak"])
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in classified.collect()}
    assert got[(f, 1)] == ("header", None)
    assert got[(f, 2)] == ("accepted", None) and got[(f, 3)] == ("accepted", None)
    assert got[(f, 4)] == ("rejected", "bad_value") and got[(f, 5)] == ("rejected", "field_count")
    assert got[(f, 6)] == ("rejected", "bad_value")
    assert got[(f, 7)][0] == got[(f, 8)][0] == got[(f, 9)][0] == "skipped"
    assert got[(f, 10)] == ("rejected", "field_count")
    typed = {r.line_no: r for r in X.accepted_rows(classified, P.MEASURES).collect() if r.file_name == g}
    assert typed[2].age == 52 and typed[2].oldpeak == 1.4 and typed[2].target == 1
    summary = {r.file_name: r for r in X.file_summary(classified).collect()}
    assert summary[f].has_bom and summary[f].crlf and summary[f].site == "CLN-101"
    assert summary[f].n_accepted + summary[f].n_skipped + summary[f].n_rejected == summary[f].n_lines - 1


def test_thirteen_column_layout_rejects_whole_file(spark):
    # A made-up extract in the older 13-column layout.
    f = "landing/cln-103/2024-01-01/old.csv"
    old_header = ",".join(c for c in P.MEASURES if c != "thal")
    rows = [(f, 1, old_header), (f, 2, "52,1,2,131,248,0,1,163,0,1.4,2,1,1"), (f, 3, "")]
    classified = X.classify_lines(_lines(spark, rows), P.MEASURES, ["oldpeak"])
    assert {r.reason for r in classified.collect()} == {"bad_header"}


def test_rerun_adds_no_rows(spark, small, tmp_path):
    classified = E.classified_lines(spark, small)
    table, quarantine = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    E.write_ingest(spark, classified, table, quarantine)
    first = (spark.read.parquet(table).count(), spark.read.parquet(quarantine).count())
    E.write_ingest(spark, classified, table, quarantine)
    assert (spark.read.parquet(table).count(), spark.read.parquet(quarantine).count()) == first
