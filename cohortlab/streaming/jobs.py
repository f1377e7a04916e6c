"""Streaming jobs over arriving exam deliveries and landed CSV extract lines.

Every job reads a folder that new Parquet files land in, processes what is
available in micro-batches (``max_files`` files each), commits progress to its
checkpoint and writes through idempotent per-batch partitions, so it can be
stopped at any point and started again with the same arguments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab import presets as P
from cohortlab.functions.joins import bounded_broadcast
from cohortlab.functions.keys import MICROS_PER_DAY, normalise_site, utc_date
from cohortlab.operators.curate import latest_per_key
from cohortlab.operators.model import score_with_stored_trees, stored_trees
from cohortlab.session import materialize
from cohortlab.sources import extracts as X
from cohortlab.streaming import upsert as U

EXAM_KEY = ["exam_id"]
EXAM_VERSION = ["revision", "ingested_at"]
SCORE_KEY = ["exam_id", "model_id"]
LINE_KEY = ["file_name", "line_no"]
MAX_FILES = 1000


@dataclass
class StreamPaths:
    """Where one streaming job keeps its progress and its tables."""

    checkpoint: str
    tables: str

    def table(self, name: str) -> str:
        return f"{self.tables}/{name}"


def read_landing(spark: SparkSession, source: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def newest_versions(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: its greatest version by ``order``, then by the other columns."""
    rest = [c for c in rows.columns if c not in keys and c not in order]
    return latest_per_key(rows, keys, [*order, *rest])


def _write_versions(table: str, checkpoint: str, stream: DataFrame, name: str,
                    build: Callable[[DataFrame], DataFrame] = lambda newest: newest) -> None:
    """Write what ``build`` makes of each batch's newest exam versions to the batch's own partition of ``table``.

    Work and memory follow the batch: nothing is kept between batches but the table, whose readers take the
    greatest version over all partitions, so an older one arriving late changes nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        build(newest_versions(batch, EXAM_KEY, EXAM_VERSION)).write.mode("overwrite").parquet(U.partition_path(table, batch_id))

    U.run_available(stream, checkpoint, handle, name)


def curate_stream(spark: SparkSession, source: str, schema: StructType, paths: StreamPaths,
                  max_files: int | None = MAX_FILES) -> None:
    """Upsert arriving deliveries into the curated exams table (highest revision, then latest arrival).

    Each micro-batch writes the newest version of the exams it holds to its own
    partition (overwritten if the batch is re-run), and readers keep the
    greatest version per exam.
    """
    stream = read_landing(spark, source, schema, max_files).withColumn("site_norm", normalise_site("site_code"))
    _write_versions(paths.table("curated_exams"), paths.checkpoint, stream, "curate_exams")


def curated_exams(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return U.read_upserted(spark, paths.table("curated_exams"), EXAM_KEY, EXAM_VERSION)


def outcome_count_stream(spark: SparkSession, source: str, schema: StructType, paths: StreamPaths,
                         max_files: int | None = MAX_FILES) -> None:
    """Keep the clinic and outcome of every exam's current version as deliveries and corrections arrive.

    Each micro-batch writes those two values of the exams it holds, and
    ``outcome_counts`` counts the current ones.
    """
    stream = read_landing(spark, source, schema, max_files).select(
        *EXAM_KEY, *EXAM_VERSION, normalise_site("site_code").alias("site"), F.col("target").cast("int").alias("target"))
    _write_versions(paths.table("exam_outcomes"), paths.checkpoint, stream, "outcome_counts")


def outcome_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current per-(site, target) exam counts."""
    current = U.read_upserted(spark, paths.table("exam_outcomes"), EXAM_KEY, EXAM_VERSION)
    return current.groupBy("site", "target").agg(F.count(F.lit(1)).alias("n"))


def score_stream(spark: SparkSession, source: str, schema: StructType, tree_nodes: DataFrame,
                 paths: StreamPaths, max_files: int | None = MAX_FILES) -> None:
    """Score each batch's newest exam versions with every stored tree; readers keep the scores of the current version."""
    trees = materialize(spark, stored_trees(tree_nodes, P.FEATURES), "stored_trees")
    stream = read_landing(spark, source, schema, max_files).select(*EXAM_KEY, *EXAM_VERSION, *P.FEATURES)
    _write_versions(paths.table("tree_scores"), paths.checkpoint, stream, "score_exams",
                    lambda newest: score_with_stored_trees(newest, trees, P.FEATURES, [*EXAM_KEY, *EXAM_VERSION]))


def stream_scores(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return U.read_upserted(spark, paths.table("tree_scores"), SCORE_KEY, EXAM_VERSION)


def extract_stream(spark: SparkSession, source: str, schema: StructType, paths: StreamPaths,
                   columns: Sequence[str] = tuple(P.MEASURES), decimal_columns: Sequence[str] = ("oldpeak",),
                   max_files: int | None = MAX_FILES) -> None:
    """Type landed CSV lines as they arrive, using each file's header even when it came in an earlier batch.

    Headers seen so far are kept in a table of their own. Those of the files that a
    batch holds are looked up once, and its lines are classified once. Lines whose file header has not
    arrived yet wait in a pending table and are retried with the next batch,
    so no line is typed without its header. Each batch lists the lines that still wait
    as rejected; once their header lands, they are typed and leave that list.
    """
    headers, pending = paths.table("headers"), paths.table("pending")
    typed, quarantine = paths.table("exam_measurements"), paths.table("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_name", "line_no", "line")
        waiting = U.read_partitions(spark, U.partition_path(pending, batch_id - 1)) if batch_id > 0 else None
        if waiting is not None:
            lines = lines.unionByName(waiting.select("file_name", "line_no", "line"))
        X.header_rows(lines, columns).write.mode("overwrite").parquet(U.partition_path(headers, batch_id))
        files = lines.select("file_name").distinct()
        spark.read.parquet(headers).filter(F.col(U.BATCH_COL) <= batch_id).drop(U.BATCH_COL) \
            .join(files, "file_name", "left_semi").dropDuplicates(["file_name"]) \
            .write.mode("overwrite").parquet(paths.table("batch_headers"))
        known = bounded_broadcast(spark.read.parquet(paths.table("batch_headers")))
        ready = lines.join(known.select("file_name"), "file_name", "left_semi")
        lines.join(known.select("file_name"), "file_name", "left_anti") \
            .write.mode("overwrite").parquet(U.partition_path(pending, batch_id))
        # Both tables below come from the same lines. Kept on disk, as a batch may be larger than memory.
        classified = X.classify_lines(ready, columns, decimal_columns, known) \
            .select("file_name", "line_no", "line", "status", "reason", *columns).persist(StorageLevel.DISK_ONLY)
        try:
            X.accepted_rows(classified, columns).write.mode("overwrite").parquet(U.partition_path(typed, batch_id))
            X.rejected_rows(classified).write.mode("overwrite").parquet(U.partition_path(quarantine, batch_id))
        finally:
            classified.unpersist()
        spark.read.parquet(U.partition_path(pending, batch_id)) \
            .select("file_name", "line_no", F.lit("bad_header").alias("reason"), "line") \
            .write.mode("overwrite").parquet(paths.table("without_header"))

    U.run_available(read_landing(spark, source, schema, max_files), paths.checkpoint, handle, "extract_ingest")


def streamed_measurements(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table("exam_measurements")).drop(U.BATCH_COL)


def streamed_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Rejected lines with their reason, those of files without a header included."""
    waiting = U.read_partitions(spark, paths.table("without_header"))
    rejected = spark.read.parquet(paths.table("quarantine")).drop(U.BATCH_COL)
    return rejected if waiting is None else rejected.unionByName(waiting)


def daily_site_count_stream(spark: SparkSession, source: str, schema: StructType, paths: StreamPaths,
                            lateness: str = "7 days", max_files: int | None = MAX_FILES) -> None:
    """Daily per-clinic counts of distinct exams in event time, emitted once a day's window closes.

    A delivery counts if it came within ``lateness`` after its exam, by its own two times, so the
    counts don't depend on where batches end. Later ones are left out of this live view (the batch reports keep them).
    Repeats and corrections count once per clinic and day. The watermark trails the latest exam a second more
    than ``lateness``, so it drops no delivery that counts as long as batches land in order of arrival, and it bounds the state.
    """
    in_time = F.col("ingested_at").between(F.col("exam_ts"), F.col("exam_ts") + F.expr(f"INTERVAL {lateness}"))
    stream = read_landing(spark, source, schema, max_files).filter(in_time) \
        .select("exam_id", "exam_ts", normalise_site("site_code").alias("site"), utc_date("exam_ts").alias("day")) \
        .withWatermark("exam_ts", f"{lateness} 1 second").dropDuplicatesWithinWatermark(["exam_id", "site", "day"])
    counts = stream.groupBy(F.window("exam_ts", "1 day"), "site").agg(F.count(F.lit(1)).alias("n")) \
        .select("site", utc_date(F.col("window.start")).alias("day"), "n")
    query = counts.writeStream.queryName("daily_site_counts").outputMode("append").format("parquet") \
        .option("path", paths.table("daily_site_counts")).option("checkpointLocation", paths.checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def daily_site_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table("daily_site_counts"))


def silent_site_stream(spark: SparkSession, source: str, schema: StructType, sites: DataFrame, paths: StreamPaths,
                       days: int = 14, max_files: int | None = MAX_FILES) -> None:
    """Report each clinic that has delivered nothing for more than ``days``, once per silence and as soon as it is certain.

    Time is the latest arrival read so far, of any delivery, so other clinics' deliveries end the wait. A batch
    is first cut down to each clinic's first and last delivery per day. Then it is compared with the last deliveries
    that the batch before left, one row per clinic. Every batch writes its own partitions from those of the one before, so running it again repeats no report.
    Deliveries of unknown clinics only move time on; they share the null clinic.
    Batches must land in order of arrival; within a batch the order doesn't matter.
    """
    daily, last, silences = (paths.table(name) for name in ("daily_deliveries", "last_deliveries", "silences"))
    known = sites.select(F.col("site_code").alias("site")).distinct()
    limit = F.lit(days * MICROS_PER_DAY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_day = batch.groupBy(normalise_site("site_code").alias("typed"), utc_date("ingested_at").alias("day")) \
            .agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
        per_day.join(known, F.col("typed") == F.col("site"), "left").select("site", "first", "last") \
            .write.mode("overwrite").parquet(U.partition_path(daily, batch_id))
        rows = spark.read.parquet(U.partition_path(daily, batch_id)).withColumn("held", F.lit(False))
        before = U.read_partitions(spark, U.partition_path(last, batch_id - 1)) if batch_id > 0 else None
        if before is not None:
            rows = rows.unionByName(before.select("site", F.col("last").alias("first"), "last", F.lit(True).alias("held")))
        micros = F.unix_micros("last")
        clock = rows.agg(F.max(micros).alias("now"), F.max(F.when(F.col("held"), micros)).alias("before")).first()
        following = F.lead(F.unix_micros("first")).over(Window.partitionBy("site").orderBy("first", "last"))
        silent = F.coalesce(following, F.lit(clock["now"])) - micros > limit
        reported = F.col("held") & (F.lit(clock["before"]) - micros > limit)
        rows.filter("site is not null").withColumn("new", silent & ~F.coalesce(reported, F.lit(False))).filter("new") \
            .select(F.col("site").alias("site_code"), F.col("last").alias("last_delivery")) \
            .write.mode("overwrite").parquet(U.partition_path(silences, batch_id))
        rows.groupBy("site").agg(F.max("last").alias("last")).write.mode("overwrite").parquet(U.partition_path(last, batch_id))

    U.run_available(read_landing(spark, source, schema, max_files), paths.checkpoint, handle, "silent_sites")


def silent_sites(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every silence reported so far, with the clinic's last delivery before it; no rows before the first delivery."""
    silences = U.read_partitions(spark, paths.table("silences"))
    return spark.createDataFrame([], "site_code string, last_delivery timestamp") if silences is None else silences.drop(U.BATCH_COL)


# Each stream job and the reader of its result.
STREAM_JOBS = {
    "curate_exams": (curate_stream, curated_exams),
    "outcome_counts": (outcome_count_stream, outcome_counts),
    "score_exams": (score_stream, stream_scores),
    "extract_ingest": (extract_stream, streamed_measurements),
    "daily_site_counts": (daily_site_count_stream, daily_site_counts),
    "silent_sites": (silent_site_stream, silent_sites),
}
# Jobs whose result is worked out from their batches; the others append to it directly.
DERIVED = ["curate_exams", "outcome_counts", "score_exams"]


def run_stream_job(spark: SparkSession, job: str, source: str, tables: str, checkpoint: str,
                   trees: str | None = None, sites: str | None = None) -> int:
    """Run one job by name until all that has arrived at ``source`` is consumed; returns the rows of its result.

    ``trees`` are the stored tree nodes that score_exams needs, ``sites`` the clinics for silent_sites. Starting a
    job again with the same folders goes on where it stopped. Results that batches don't hold as such are written to ``result`` below ``tables``.
    """
    start, read = STREAM_JOBS[job]
    paths, schema = StreamPaths(checkpoint, tables), spark.read.parquet(source).schema
    needed = {"score_exams": trees, "silent_sites": sites}
    if job in needed and needed[job] is None:
        raise ValueError(f"{job} needs the path of its {'trees' if job == 'score_exams' else 'sites'}")
    start(spark, source, schema, *([spark.read.parquet(needed[job])] if job in needed else []), paths)
    if job not in DERIVED:
        return read(spark, paths).count()
    written = Observation()
    read(spark, paths).observe(written, F.count(F.lit(1)).alias("rows")) \
        .write.mode("overwrite").parquet(paths.table("result"))
    return written.get["rows"]


def differing_exams(snapshot: DataFrame, other: DataFrame) -> DataFrame:
    """Exams that ``other`` doesn't hold just as ``snapshot`` does, which has each exam once.

    Rows meet by exam. Curated exams already lie that way once their newest versions are found, so only the snapshot moves.
    """
    ours = snapshot.select(*EXAM_KEY, F.struct("*").alias("_ours"))
    theirs = other.groupBy(*EXAM_KEY).agg(F.first(F.struct("*")).alias("_theirs"), F.count(F.lit(1)).alias("_times"))
    same = F.col("_ours").eqNullSafe(F.col("_theirs")) & (F.col("_times") == 1)
    return theirs.join(ours, EXAM_KEY, "full_outer").filter(~F.coalesce(same, F.lit(False)))


def compact_curated(spark: SparkSession, paths: StreamPaths, snapshot: str, expected: DataFrame | None = None) -> DataFrame:
    """Fold the curated table's batches into one snapshot and return it.

    With ``expected``, the curated exams from another source, any difference is an error.
    """
    U.compact(spark, paths.table("curated_exams"), snapshot, EXAM_KEY, EXAM_VERSION)
    folded = spark.read.parquet(snapshot)
    if expected is not None and not differing_exams(folded, expected := expected.select(folded.columns)).isEmpty():
        # Every distinct row once, with how many times more the snapshot holds it: both sides are read and moved once.
        sides = folded.withColumn("_times", F.lit(1)).union(expected.withColumn("_times", F.lit(-1)))
        surplus = sides.groupBy(*folded.columns).agg(F.sum("_times").alias("_times"))
        differing = surplus.agg(F.sum(F.abs("_times"))).first()[0]
        if differing:
            raise ValueError(f"{differing} rows of the snapshot and the curated exams differ")
    return folded
