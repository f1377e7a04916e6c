"""The shared work folder, write-once helpers and the size-checked broadcast."""

from __future__ import annotations

from cohortlab.functions.joins import bounded_broadcast, text_bytes
from cohortlab.session import fresh_dir, materialize, work_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_work_root_is_the_session_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_round_trips_rows(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    back = materialize(spark, df, "round_trip")
    assert sorted(r.k for r in back.collect()) == list(range(100))


def test_broadcast_only_under_the_bound(spark):
    big, small = spark.range(1000).withColumnRenamed("id", "k"), spark.range(10).withColumnRenamed("id", "k")
    assert text_bytes(small) == 10 * len('{"k":0}') and text_bytes(small.limit(0)) == 0
    assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small, 70), "k"))
    assert "BroadcastHashJoin" not in _plan(big.join(bounded_broadcast(small, 69), "k"))
