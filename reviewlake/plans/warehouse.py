"""Gold tables: declared schemas, validation, full reloads and range reads.

Gold tables are catalog tables ``USING parquet`` in one database per lake.
The four time-based tables are partitioned by the year of their timestamp
(stored as ``year_partition``, hidden by the reader); the business table is
clustered by state and city so Parquet min/max statistics skip files.

A load replaces all rows of an existing table.  Because a Parquet overwrite
is not atomic, the rows are typed and checked first: a missing required
column or a NULL in a non-nullable column fails before anything is written,
leaving the previous rows in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
import re
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.plans import entities as E


@dataclass(frozen=True)
class GoldTable:
    """Declared gold schema of one entity and how it is stored."""

    name: str
    columns: list[tuple[str, str]]
    time_column: str | None = None
    cluster_by: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    labels: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def stored_columns(self) -> list[tuple[str, str]]:
        if self.time_column:
            return self.columns + [("year_partition", "int")]
        return self.columns


GOLD_BUSINESS = GoldTable(
    name="business",
    columns=[
        ("business_id", "string"), ("categories", "string"), ("city", "string"),
        ("address", "string"), ("attributes", E.ATTRIBUTES_TYPE), ("hours", E.HOURS_TYPE),
        ("is_open", "boolean"), ("latitude", "double"), ("longitude", "double"),
        ("name", "string"), ("postal_code", "string"), ("review_count", "bigint"),
        ("stars", "double"), ("state", "string"), ("state_partition", "string"),
    ],
    cluster_by=["state_partition", "city"],
    labels={"entity": "business"},
)

GOLD_REVIEW = GoldTable(
    name="review",
    columns=[
        ("review_id", "string"), ("user_id", "string"), ("business_id", "string"),
        ("stars", "double"), ("useful", "bigint"), ("funny", "bigint"), ("cool", "bigint"),
        ("date", "timestamp"), ("text", "string"), ("text_length", "bigint"),
        ("engagement", "bigint"),
    ],
    time_column="date",
    labels={"entity": "review"},
)

GOLD_USER = GoldTable(
    name="user",
    columns=[
        ("user_id", "string"), ("name", "string"), ("member_since", "timestamp"),
        ("review_count", "bigint"), ("average_stars", "double"), ("nb_friends", "bigint"),
        ("elite_count", "bigint"), ("engagement", "bigint"),
    ],
    time_column="member_since",
    not_null=["nb_friends", "elite_count"],
    labels={"entity": "user"},
)

GOLD_TIP = GoldTable(
    name="tip",
    columns=[
        ("user_id", "string"), ("business_id", "string"), ("compliment_count", "bigint"),
        ("date", "timestamp"), ("text", "string"),
    ],
    time_column="date",
    labels={"entity": "tip"},
)

GOLD_CHECKIN = GoldTable(
    name="checkin",
    columns=[("business_id", "string"), ("timestamp", "timestamp")],
    time_column="timestamp",
    labels={"entity": "checkin"},
)

GOLD_TABLES = {t.name: t for t in (GOLD_BUSINESS, GOLD_REVIEW, GOLD_USER, GOLD_TIP, GOLD_CHECKIN)}

# Columns without which a gold load cannot run at all.
GOLD_REQUIRED = {
    "business": ["business_id", "name", "address", "city", "state_partition"],
    "review": ["review_id", "user_id", "business_id"],
    "user": ["user_id", "name", "nb_friends", "elite_count"],
    "tip": ["user_id", "business_id", "text"],
    "checkin": ["business_id", "timestamp"],
}


class GoldValidationError(ValueError):
    """Rows do not satisfy the declared gold schema; nothing was written."""


def _ddl_type(t: str) -> str:
    return re.sub(r"(\w+): ", r"`\1`: ", t)


def database_name(lake: str) -> str:
    """A catalog database name derived from a lake folder."""
    return "lake_" + re.sub(r"[^0-9a-zA-Z]", "_", lake.rstrip("/").split("/")[-1]).lower()


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Declare the gold database and its five empty typed tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for t in GOLD_TABLES.values():
        cols = ", ".join(f"`{c}` {_ddl_type(typ)}" for c, typ in t.stored_columns)
        part = " PARTITIONED BY (year_partition)" if t.time_column else ""
        props = ", ".join(f"'{k}' = '{v}'" for k, v in t.labels.items())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{t.name}` ({cols}) USING parquet"
            f"{part} LOCATION '{location}/{t.name}' TBLPROPERTIES ({props})"
        )


def conform_schema(df: DataFrame, gold: GoldTable) -> DataFrame:
    """Select the declared columns by name, in order, cast to their types.

    Structs are rebuilt field by field by name.  A missing required column
    raises; a missing optional column becomes a typed NULL.
    """
    required = GOLD_REQUIRED[gold.name]
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise GoldValidationError(f"{gold.name}: missing required columns {missing}")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c, typ in gold.columns:
        if c not in types:
            out.append(F.lit(None).cast(_ddl_type(typ)).alias(c))
        elif typ.startswith("struct<"):
            out.append(E._struct_by_name(c, types[c], typ))
        else:
            out.append(F.col(c).try_cast(typ).alias(c))
    if gold.time_column:
        out.append(F.year(F.col(gold.time_column).try_cast("timestamp")).alias("year_partition"))
    return df.select(*out)


def validate(df: DataFrame, gold: GoldTable) -> None:
    """Fail before writing when a non-nullable column holds a NULL.

    One pass that reads only the non-nullable columns.
    """
    if not gold.not_null:
        return
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in gold.not_null]).first()
    bad = {c: counts[c] for c in gold.not_null if counts[c]}
    if bad:
        raise GoldValidationError(f"{gold.name}: NULLs in non-nullable columns {bad}")


def clustered(df: DataFrame, cols: list[str], tiebreak: str | None = None) -> DataFrame:
    """Range-partition and sort rows so each file covers a narrow key range.

    A tie-breaking column is added to the range key, so one hot value is
    split over several partitions instead of filling one.
    """
    keys = cols + ([tiebreak] if tiebreak else [])
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


@contextmanager
def static_overwrite(spark: SparkSession) -> Iterator[None]:
    """Overwrite whole tables inside this block, whatever the session's mode.

    Jobs that load several tables at once enter it around all of them; the
    loads then find the mode set and leave it alone.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    if before.lower() == "static":
        yield
        return
    spark.conf.set(key, "static")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def truncate_load(df: DataFrame, table_name: str) -> None:
    """Replace all rows of an existing table; fail if it does not exist.

    Columns are matched by name, then written in the table's order.  The
    session's overwrite mode is forced to static for the write and restored,
    so no stale partition survives.
    """
    spark = df.sparkSession
    target_cols = spark.table(table_name).columns
    with static_overwrite(spark):
        df.select(*target_cols).write.insertInto(table_name, overwrite=True)


def gold_reader(spark: SparkSession, table_name: str, gold: GoldTable) -> DataFrame:
    """Gold rows in declared order, hiding the stored year partition."""
    return spark.table(table_name).select(*gold.column_names)


def load_gold(silver: DataFrame, database: str, entity: str) -> DataFrame:
    """Conform, validate and reload one gold table; return it as read."""
    gold = GOLD_TABLES[entity]
    table_name = f"`{database}`.`{entity}`"
    rows = conform_schema(silver, gold)
    validate(rows, gold)
    if gold.cluster_by:
        rows = clustered(rows, gold.cluster_by, tiebreak="business_id")
    truncate_load(rows, table_name)
    return gold_reader(silver.sparkSession, table_name, gold)


def read_range(spark: SparkSession, database: str, entity: str, start: str | datetime,
               end: str | datetime) -> DataFrame:
    """Gold rows whose time lies in [start, end), reading only overlapping years.

    The year bounds are added as a filter on the partition column, which
    Spark turns into partition pruning; the time filter keeps exact bounds.
    """
    gold = GOLD_TABLES[entity]
    ts = gold.time_column
    start_ts = F.lit(start).cast("timestamp")
    end_ts = F.lit(end).cast("timestamp")
    start_year = _year(start)
    last_year = _year(end, exclusive=True)
    df = spark.table(f"`{database}`.`{entity}`")
    df = df.where(F.col("year_partition").between(start_year, last_year))
    df = df.where((F.col(ts) >= start_ts) & (F.col(ts) < end_ts))
    return df.select(*gold.column_names)


def _year(v: str | datetime, exclusive: bool = False) -> int:
    if isinstance(v, str):
        v = datetime.fromisoformat(v.replace("Z", "+00:00"))
    if v.tzinfo is not None:
        v = v.astimezone(timezone.utc)
    if exclusive and (v.month, v.day, v.hour, v.minute, v.second, v.microsecond) == (1, 1, 0, 0, 0, 0):
        return v.year - 1
    return v.year


# ------------------------------------------------------------------ jobs


@dataclass
class Lake:
    """Folders and catalog database of one lake."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    @property
    def gold_location(self) -> str:
        return f"{self.root}/gold"

    @property
    def database(self) -> str:
        return database_name(self.root)

    def ensure_tables(self, spark: SparkSession) -> None:
        create_tables(spark, self.database, self.gold_location)

    def gold_table(self, entity: str) -> str:
        return f"`{self.database}`.`{entity}`"


def new_lake(spark: SparkSession, name: str) -> Lake:
    """A fresh lake with its gold tables declared."""
    lake = Lake(session.new_work_dir(spark, name))
    lake.ensure_tables(spark)
    return lake


def refresh_entity(raw: DataFrame, entity: str, lake: Lake) -> DataFrame:
    """Raw rows of one entity through silver into gold; returns gold."""
    silver = E.build_silver(raw, entity, lake.silver(entity))
    return load_gold(silver, lake.database, entity)


def _gold_query(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    session.prepare(spark)
    table_name = {
        "business": "businesses", "review": "reviews", "user": "users", "tip": "tips",
        "checkin": "checkin_events",
    }[entity]
    lake = new_lake(spark, f"gold-{entity}")
    raw = E.table(spark, tables_dir, table_name)
    return refresh_entity(raw, entity, lake)


def gold_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload gold businesses from their silver rows, clustered by state and city."""
    return _gold_query(spark, tables_dir, "business")


def gold_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload gold reviews from their silver rows, partitioned by year."""
    return _gold_query(spark, tables_dir, "review")


def gold_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload gold users from their silver rows, partitioned by sign-up year."""
    return _gold_query(spark, tables_dir, "user")


def gold_tip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload gold tips from their silver rows, partitioned by year."""
    return _gold_query(spark, tables_dir, "tip")


def gold_checkin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload gold check-ins from their silver rows, partitioned by year."""
    return _gold_query(spark, tables_dir, "checkin")


def reviews_by_period(spark: SparkSession, tables_dir: str, start: str = "2019-01-01 00:00:00",
                      end: str = "2020-01-01 00:00:00") -> DataFrame:
    """Gold reviews dated in [start, end), touching only overlapping years."""
    session.prepare(spark)
    lake = new_lake(spark, "gold-review-range")
    refresh_entity(E.table(spark, tables_dir, "reviews"), "review", lake)
    return read_range(spark, lake.database, "review", start, end)


def gold_review_range_by_business(spark: SparkSession, tables_dir: str, start: str = "2019-01-01 00:00:00",
                                  end: str = "2020-01-01 00:00:00", business_id: str | None = None) -> DataFrame:
    """Gold reviews of one business dated in [start, end); by default the most reviewed one of that time."""
    session.prepare(spark)
    lake = new_lake(spark, "gold-business-range")
    refresh_entity(E.table(spark, tables_dir, "reviews"), "review", lake)
    rows = read_range(spark, lake.database, "review", start, end)
    if business_id is None:
        most = rows.groupBy("business_id").count().orderBy(F.desc("count"), "business_id").first()
        business_id = most.business_id if most else None
    return rows.where(F.col("business_id") == F.lit(business_id))


# ------------------------------------------------------- reference SQL
# Gold rows as the gold reader returns them, over the raw export tables.

GOLD_REVIEW_SQL = f"""
SELECT review_id, user_id, business_id, stars, useful, funny, cool, date, text,
       CAST(text_length AS BIGINT) AS text_length, engagement
FROM ({E.CLEAN_REVIEWS_SQL})
"""

GOLD_USER_SQL = f"""
SELECT user_id, name, member_since, review_count, average_stars, CAST(nb_friends AS BIGINT) AS nb_friends,
       CAST(elite_count AS BIGINT) AS elite_count, engagement
FROM ({E.CLEAN_USERS_SQL})
"""

GOLD_TIP_SQL = f"""
SELECT user_id, business_id, compliment_count, date, text FROM ({E.CLEAN_TIPS_SQL})
"""

GOLD_CHECKIN_SQL = f"""
SELECT business_id, timestamp FROM ({E.TYPED_CHECKINS_SQL})
"""

GOLD_BUSINESS_SQL = f"""
SELECT business_id, categories, city, address, attributes, hours, is_open, latitude, longitude, name,
       postal_code, CAST(review_count AS BIGINT) AS review_count, stars, state, state_partition
FROM ({E.BUSINESS_SILVER_SQL})
"""

REVIEWS_BY_PERIOD_SQL = f"""
SELECT * FROM ({GOLD_REVIEW_SQL})
WHERE date >= TIMESTAMP '2019-01-01 00:00:00' AND date < TIMESTAMP '2020-01-01 00:00:00'
"""
