"""Reading the screening tables and registering them for SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below a data folder: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table; selecting ``columns`` here lets the scan read only those."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_delimited(spark: SparkSession, path: str, fmt: str = "csv", header: bool = True,
                   sep: str = ",", infer_schema: bool = False,
                   schema: StructType | str | None = None, **options) -> DataFrame:
    """Load a file by format name with header and separator options.

    Pass ``schema`` to skip the extra pass that type inference costs; Spark's
    CSV reader strips a leading byte-order mark and CRLF line ends itself.
    """
    reader = spark.read.format(fmt).option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def register_view(df: DataFrame, name: str) -> str:
    """Register ``df`` for SQL under ``name``, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return name


def scan_view(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a registered view, read back through SQL."""
    return spark.sql(f"SELECT * FROM `{name}`")
