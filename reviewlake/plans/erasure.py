"""Erase users from the stored tables when they ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake import session
from reviewlake.plans import entities as E
from reviewlake.plans import warehouse as W
from reviewlake.sources.files import parquet_scan, table

#: Entities that say who wrote them, and their export tables.
PERSONAL = {"user": "users", "review": "reviews", "tip": "tips"}


def erase_rows(spark: SparkSession, path: str, schema: StructType, partition: str, user_ids: list[str]) -> tuple[int, int]:
    """Remove the users' rows from a partitioned Parquet dataset; returns rows removed and left.

    Only partitions that hold such rows are written anew, and none if there
    are no such rows.  An overwrite by partition can't empty one, so where a
    partition loses all its rows the whole dataset is replaced.  The rows that
    stay are first written aside, so they survive a write that fails.  They
    come in the order of the old files, one partition after another, so they
    need no shuffle to fill as few files as before.
    """
    rows = parquet_scan(spark, path, schema)
    theirs = F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))
    counts = rows.groupBy(partition).agg(F.count_if(theirs).alias("removed"), F.count_if(~theirs).alias("left")).collect()
    touched = [c for c in counts if c.removed]
    if touched:
        emptied = any(not c.left for c in touched)
        kept = rows.where(~theirs)
        if not emptied:
            years = [c[partition] for c in touched]
            known = F.col(partition).isin([y for y in years if y is not None])
            kept = kept.where(F.coalesce(known, F.lit(None in years)))
        aside = session.new_work_dir(spark, "kept")
        kept.write.parquet(aside)
        mode = "static" if emptied else "dynamic"
        parquet_scan(spark, aside, schema).write.mode("overwrite").option(
            "partitionOverwriteMode", mode).partitionBy(partition).parquet(path)
    return sum(c.removed for c in counts), sum(c.left for c in counts)


def erase_users(spark: SparkSession, lake: W.Lake, silver: dict[str, StructType], user_ids: list[str]) -> DataFrame:
    """Remove users from a lake's silver and gold tables, and count what went.

    ``silver`` has the schema of each silver dataset.  Ids compare exactly, and
    an unknown id is no error.  A second run with the same ids removes nothing.
    """
    report = []
    for entity, schema in silver.items():
        report.append(("silver", entity, *erase_rows(spark, lake.silver(entity), schema, E.ENTITIES[entity].partition, user_ids)))
        gold = spark.table(lake.gold_table(entity)).schema
        report.append(("gold", entity, *erase_rows(spark, f"{lake.gold_location}/{entity}", gold, "year_partition", user_ids)))
        spark.catalog.refreshTable(lake.gold_table(entity))
    return spark.createDataFrame(report, "layer string, entity string, rows_removed bigint, rows_left bigint")


def personal_lake(spark: SparkSession, tables_dir: str) -> tuple[W.Lake, dict[str, StructType]]:
    """A lake with the silver and gold tables that name users, and its silver schemas."""
    session.prepare(spark)
    lake, schemas = W.new_lake(spark, "erasure"), {}
    for entity, name in PERSONAL.items():
        silver = E.build_silver(table(spark, tables_dir, name), entity, lake.silver(entity))
        W.load_gold(silver, lake.database, entity)
        schemas[entity] = silver.schema
    return lake, schemas


def user_erasure(spark: SparkSession, tables_dir: str, user_ids: list[str] | None = None) -> DataFrame:
    """Erase users, by default the one with most reviews, and report rows removed and left."""
    lake, schemas = personal_lake(spark, tables_dir)
    if user_ids is None:
        reviews = parquet_scan(spark, lake.silver("review"), schemas["review"])
        most = reviews.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(1)
        user_ids = [r.user_id for r in most.collect()]
    return erase_users(spark, lake, schemas, user_ids)
