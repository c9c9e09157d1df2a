"""The history of business records over successive landed exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.functions import jsonlines as J
from reviewlake.functions.routing import landed_entity
from reviewlake.plans.ingest import LINE_CLASS_SQL, typed_json_sql
from reviewlake.sources import landing as L
from reviewlake.sources.files import read_dataset, table

#: What a version of a business consists of; a change in any of these is a new version.
TRACKED = ["name", "address", "city", "state", "stars", "is_open"]
HISTORY_SCHEMA = (
    "business_id string, source_generation bigint, valid_from timestamp, valid_to timestamp, name string, "
    "address string, city string, state string, stars double, is_open boolean"
)
APPLIED_SCHEMA = "run string, generation bigint"


def business_records(lines: DataFrame) -> DataFrame:
    """Each file's last complete record of every business.

    Text counts only as a JSON string, stars and is_open only as numbers.  A
    record without an id, name, address, city or state is ignored.
    """
    rec = F.col("rec")
    text = [J.string_field(rec, c).alias(c) for c in ("business_id", "name", "address", "city", "state")]
    read = L.records(lines).select(
        "generation", F.struct("line_no", "item").alias("place"), *text, J.number_field(rec, "stars").alias("stars"),
        (J.number_field(rec, "is_open") != 0).alias("is_open"))
    complete = read.dropna(subset=["business_id", "name", "address", "city", "state"])
    last = complete.groupBy("business_id", "generation").agg(F.max_by(F.struct(*TRACKED), "place").alias("version"))
    return last.select("business_id", F.col("generation").alias("source_generation"), "version.*")


def versions_in_time(records: DataFrame) -> DataFrame:
    """Of each business's records in order of time, those that differ from the one before, with their time spans."""
    in_time = Window.partitionBy("business_id").orderBy("valid_from", "source_generation")
    version = F.struct(*TRACKED)
    changed = records.withColumn("changed", ~F.coalesce(F.lag(version).over(in_time).eqNullSafe(version), F.lit(False)))
    kept = changed.where("changed").drop("changed")
    return kept.withColumn("valid_to", F.lead("valid_from").over(in_time))


def apply_business_files(events: DataFrame, lines: DataFrame, table_dir: str) -> DataFrame:
    """Bring the history table in ``table_dir`` up to date with all landed business files, and return it.

    Each file version is applied once; without a new one nothing is read or
    written but the list of files.  A run writes a new snapshot of the table
    and then lists its files together with the snapshot's name, so readers and
    later runs see a snapshot only once it is whole, and a run that broke off
    is simply done again.  A file that arrives after later ones takes its place
    in time among the versions that the table holds.
    """
    spark = events.sparkSession
    applied = read_dataset(spark, f"{table_dir}/applied", APPLIED_SCHEMA)
    files = L.select_input_files(L.object_versions(events), top_level_only=False)
    files = files.where(landed_entity("name") == "business").join(applied, "generation", "left_anti")
    last = applied.agg(F.max("run")).first()[0]
    run = f"{int(last.split('-')[0]) + 1 if last else 1:08d}-{uuid.uuid4().hex[:8]}"
    files.select(F.col("generation").alias("source_generation"), F.col("time_created").alias("valid_from")).write.parquet(f"{table_dir}/files/{run}")
    new = spark.read.schema("source_generation bigint, valid_from timestamp").parquet(f"{table_dir}/files/{run}")
    held = spark.read.schema(HISTORY_SCHEMA).parquet(f"{table_dir}/history/{last}") if last else spark.createDataFrame([], HISTORY_SCHEMA)
    if new.isEmpty():
        return held
    generations = new.select(F.col("source_generation").alias("generation"))
    records = business_records(lines.join(generations, "generation", "left_semi")).join(new, "source_generation")
    history = versions_in_time(held.drop("valid_to").unionByName(records))
    history.select(*held.columns).write.parquet(f"{table_dir}/history/{run}")
    generations.select(F.lit(run).alias("run"), "generation").coalesce(1).write.mode("append").parquet(f"{table_dir}/applied")
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{table_dir}/history/{run}")


def business_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every business record in the landed exports, with the time in which it held."""
    session.prepare(spark)
    return apply_business_files(table(spark, tables_dir, "landed_files"), table(spark, tables_dir, "file_lines"),
                                session.new_work_dir(spark, "business-history"))


# ------------------------------------------------------- reference SQL

BUSINESS_HISTORY_SQL = f"""
WITH files AS (
  SELECT generation, time_created FROM (SELECT generation, any_value(name) AS name, min(time_created) AS time_created FROM landed_files GROUP BY 1)
  WHERE starts_with(name, 'json_file/') AND ends_with(name, '.json') AND contains(lower(name[11:]), 'business')
),
k AS (SELECT * FROM ({LINE_CLASS_SQL}) WHERE generation IN (SELECT generation FROM files)),
recs AS (
  SELECT generation, line_no, 0 AS item, j AS rec FROM k WHERE t = 'OBJECT'
  UNION ALL
  SELECT generation, line_no, i, json_extract(j, '$[' || i || ']') FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM k WHERE t = 'ARRAY' AND all_objects)
),
typed AS (
  SELECT generation, line_no, item, {", ".join(typed_json_sql(c, "string") for c in ("business_id", "name", "address", "city", "state"))},
         {typed_json_sql("stars", "number")}, {typed_json_sql("is_open", "number")}
  FROM recs
),
last AS (
  SELECT business_id, generation AS source_generation, time_created AS valid_from, name, address, city, state, stars, is_open <> 0 AS is_open
  FROM typed JOIN files USING (generation)
  WHERE business_id IS NOT NULL AND name IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY business_id, generation ORDER BY line_no DESC, item DESC) = 1
),
changed AS (
  SELECT * FROM last WINDOW w AS (PARTITION BY business_id ORDER BY valid_from, source_generation)
  QUALIFY row_number() OVER w = 1 OR row(name, address, city, state, stars, is_open) IS DISTINCT FROM lag(row(name, address, city, state, stars, is_open)) OVER w
)
SELECT business_id, source_generation, valid_from,
       lead(valid_from) OVER (PARTITION BY business_id ORDER BY valid_from, source_generation) AS valid_to, name, address, city, state, stars, is_open
FROM changed
"""
