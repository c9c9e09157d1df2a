"""File sources and sinks.

Raw exports are newline-delimited JSON read with schema inference; silver
data is Parquet partitioned by one column.  Writes always replace the whole
target (static overwrite), so a partition that disappears from the input
disappears from the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read one JSON record per line; bad lines land in ``_corrupt_record``.

    Nested objects become structs, sparse keys merged by name.  Passing a
    schema skips the inference scan, but marks rows whose values do not fit
    it as corrupt, so inference stays the default.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("multiLine", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet export table of a folder, e.g. ``reviews``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def parquet_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read every Parquet file of a dataset across its partitions.

    A schema types the partition columns (so a state code never becomes a
    number) and lets an empty dataset be read at all.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def jsonl_sink(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def partitioned_parquet_sink(df: DataFrame, path: str, by: str | list[str]) -> None:
    """Write one Parquet folder per partition value, replacing the dataset.

    A NULL or empty partition value lands in the default partition, which is
    kept.  The overwrite is static whatever the session default, so stale
    partitions never survive.  Rows of one partition value are brought
    together first, a large one over several tasks, so there are few files.
    """
    by = [by] if isinstance(by, str) else list(by)
    (
        df.hint("rebalance", *by).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


def read_dataset(spark: SparkSession, path: str, schema: StructType | str,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Read a Parquet dataset, creating it empty first if it does not exist.

    The empty write uses mode ``ignore``, so an existing dataset is left
    exactly as it is.
    """
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)
