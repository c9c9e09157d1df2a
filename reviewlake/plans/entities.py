"""The five entities and their bronze-to-silver jobs.

Each entity has a cleaning function (raw DataFrame to cleaned DataFrame,
nothing written) and a silver job that writes the cleaned rows as Parquet
partitioned by one column and returns them as read back.  Analytic queries
reuse the cleaning functions directly, so they see exactly the silver rows
without a round trip through storage.

Raw input may come from the JSON reader (inferred, possibly widened types)
or from typed export tables; every raw field is cast to its expected type
with ``try_cast``, and optional fields absent from the input are added as
typed NULLs.  A required field that is absent fails the job before any write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from reviewlake import session
from reviewlake.functions.columns import (
    engagement,
    hash_fraction_keep,
    list_count,
    nonzero_flag,
    parse_timestamp,
    parse_timestamp_format,
    text_length,
    year_of,
)
from reviewlake.functions.sqltext import exact_timestamp, lenient_timestamp, nulls_last_order, strip_white_space
from reviewlake.operators.clean import (
    copy_partition_column,
    dedup_by_key,
    dedup_rows,
    drop_columns,
    drop_corrupt,
    require_non_empty,
    require_not_null,
)
from reviewlake.operators.generators import explode_list
from reviewlake.sources.files import jsonl_sink, parquet_scan, partitioned_parquet_sink, table

# Attribute fields of a business record, in name order.
ATTRIBUTE_FIELDS = [
    "AcceptsInsurance", "AgesAllowed", "Alcohol", "Ambience", "BYOB", "BYOBCorkage",
    "BestNights", "BikeParking", "BusinessAcceptsBitcoin", "BusinessAcceptsCreditCards",
    "BusinessParking", "ByAppointmentOnly", "Caters", "CoatCheck", "Corkage",
    "DietaryRestrictions", "DogsAllowed", "DriveThru", "GoodForDancing", "GoodForKids",
    "GoodForMeal", "HairSpecializesIn", "HappyHour", "HasTV", "Music", "NoiseLevel",
    "Open24Hours", "OutdoorSeating", "RestaurantsAttire", "RestaurantsCounterService",
    "RestaurantsDelivery", "RestaurantsGoodForGroups", "RestaurantsPriceRange2",
    "RestaurantsReservations", "RestaurantsTableService", "RestaurantsTakeOut", "Smoking",
    "WheelchairAccessible", "WiFi",
]

# Opening-hours fields of a business record, in name order.
HOURS_FIELDS = ["Friday", "Monday", "Saturday", "Sunday", "Thursday", "Tuesday", "Wednesday"]

ATTRIBUTES_TYPE = "struct<" + ", ".join(f"{f}: string" for f in ATTRIBUTE_FIELDS) + ">"
HOURS_TYPE = "struct<" + ", ".join(f"{f}: string" for f in HOURS_FIELDS) + ">"

# User columns the silver job removes (lists, votes and compliment counts).
USER_DROPPED_COLUMNS = [
    "friends", "elite", "fans", "useful", "funny", "cool", "type",
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
]


@dataclass(frozen=True)
class Entity:
    """What a raw export of one entity holds and where its silver goes."""

    name: str
    raw_fields: list[tuple[str, str]]
    required: list[str]
    partition: str
    silver_columns: list[str]
    key: list[str] = field(default_factory=list)


BUSINESS = Entity(
    name="business",
    raw_fields=[
        ("business_id", "string"), ("name", "string"), ("address", "string"), ("city", "string"),
        ("state", "string"), ("postal_code", "string"), ("latitude", "double"),
        ("longitude", "double"), ("stars", "double"), ("review_count", "bigint"),
        ("is_open", "bigint"), ("attributes", ATTRIBUTES_TYPE), ("categories", "string"),
        ("hours", HOURS_TYPE),
    ],
    required=["business_id", "name", "address", "city", "state"],
    partition="state",
    silver_columns=[
        "business_id", "name", "address", "city", "state", "postal_code", "latitude",
        "longitude", "stars", "review_count", "is_open", "attributes", "categories", "hours",
        "state_partition",
    ],
    key=["business_id"],
)

REVIEW = Entity(
    name="review",
    raw_fields=[
        ("review_id", "string"), ("user_id", "string"), ("business_id", "string"),
        ("stars", "double"), ("useful", "bigint"), ("funny", "bigint"), ("cool", "bigint"),
        ("text", "string"), ("date", "string"),
    ],
    required=["review_id", "user_id", "business_id"],
    partition="year_partition",
    silver_columns=[
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
        "date", "text_length", "engagement", "year_partition",
    ],
    key=["review_id"],
)

USER = Entity(
    name="user",
    raw_fields=[
        ("user_id", "string"), ("name", "string"), ("review_count", "bigint"),
        ("member_since", "string"), ("useful", "bigint"), ("funny", "bigint"),
        ("cool", "bigint"), ("elite", "string"), ("friends", "string"),
        ("average_stars", "double"),
    ],
    required=["user_id", "name"],
    partition="year_partition",
    silver_columns=[
        "user_id", "name", "review_count", "member_since", "average_stars", "nb_friends",
        "elite_count", "engagement", "year_partition",
    ],
    key=["user_id"],
)

TIP = Entity(
    name="tip",
    raw_fields=[
        ("user_id", "string"), ("business_id", "string"), ("text", "string"),
        ("date", "string"), ("compliment_count", "bigint"),
    ],
    required=["business_id", "user_id", "text"],
    partition="year",
    silver_columns=["user_id", "business_id", "text", "date", "compliment_count", "year"],
)

CHECKIN = Entity(
    name="checkin",
    raw_fields=[("business_id", "string"), ("timestamp", "string")],
    required=[],
    partition="year_partition",
    silver_columns=["business_id", "timestamp", "year_partition"],
)

WIDE_CHECKIN = Entity(
    name="checkin",
    raw_fields=[("business_id", "string"), ("date", "string")],
    required=[],
    partition="",
    silver_columns=["business_id", "timestamp"],
)

ENTITIES = {e.name: e for e in (BUSINESS, REVIEW, USER, TIP, CHECKIN)}


class MissingColumnError(ValueError):
    """A raw input lacks a column the job cannot do without."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform_raw(df: DataFrame, entity: Entity, must_have: list[str] | None = None) -> DataFrame:
    """Type the raw fields an entity uses; add absent optional ones as NULL.

    Other input columns pass through unchanged.  Struct fields are matched
    by name, so a struct with fewer or reordered fields still lands right.
    The projection is one list of SQL expressions, parsed by the JVM once.
    """
    df = drop_corrupt(df)
    must_have = entity.required if must_have is None else must_have
    missing = [c for c in must_have if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{entity.name} input lacks required columns {missing}")
    present = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, typ in entity.raw_fields:
        q = _quote(name)
        if name in present:
            if present[name].simpleString() == typ.replace(" ", ""):
                out.append(q)
            elif typ.startswith("struct<"):
                out.append(f"{struct_by_name_sql(q, present[name], typ)} AS {q}")
            else:
                out.append(f"try_cast({q} AS {typ}) AS {q}")
        else:
            out.append(f"CAST(NULL AS {_sql_type(typ)}) AS {q}")
    known = {n for n, _ in entity.raw_fields}
    rest = [_quote(c) for c in df.columns if c not in known]
    return df.selectExpr(*out, *rest)


def _struct_fields(want: str) -> list[tuple[str, str]]:
    inner = want[len("struct<"):-1]
    return [(p.split(":")[0].strip(), p.split(":")[1].strip()) for p in inner.split(",")]


def _sql_type(typ: str) -> str:
    if not typ.startswith("struct<"):
        return typ
    return "struct<" + ", ".join(f"{_quote(n)}: {t}" for n, t in _struct_fields(typ)) + ">"


def struct_by_name_sql(path: str, have, want: str) -> str:
    """SQL rebuilding a struct with the wanted fields, matched by name."""
    have_fields = {f.name for f in have.fields} if isinstance(have, StructType) else set()
    parts = []
    for fname, ftype in _struct_fields(want):
        value = f"try_cast({path}.{_quote(fname)} AS {ftype})" if fname in have_fields else f"CAST(NULL AS {ftype})"
        parts.append(f"'{fname}', {value}")
    return f"CASE WHEN {path} IS NOT NULL THEN named_struct({', '.join(parts)}) END"


def _struct_by_name(name: str, have, want: str) -> F.Column:
    """Rebuild a struct column with the wanted fields, matched by name."""
    return F.expr(struct_by_name_sql(_quote(name), have, want)).alias(name)


# ---------------------------------------------------------------- cleaning
# ``within`` names further columns that are kept; rows are unique in each of their values,
# so many exports can be cleaned at once as if each were alone.


def clean_businesses(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Complete, unique, typed businesses, with ``state_partition``."""
    df = conform_raw(raw, BUSINESS)
    df = require_not_null(df, BUSINESS.required)
    df = df.select(
        "business_id", "name", "address", "city", "state", "postal_code", "latitude",
        "longitude", "stars", F.col("review_count").try_cast("int").alias("review_count"),
        nonzero_flag("is_open").alias("is_open"), "attributes", "categories", "hours", *within,
    )
    df = copy_partition_column(df, "state", "state_partition")
    return dedup_by_key(df, [*within, *BUSINESS.key])


def clean_reviews(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Unique complete reviews with text length, engagement and year."""
    df = conform_raw(raw, REVIEW)
    df = df.select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
        parse_timestamp("date").alias("date"), *within,
    )
    df = df.select(
        "*",
        text_length("text").alias("text_length"),
        engagement("useful", "funny", "cool").alias("engagement"),
        year_of("date").alias("year_partition"),
    )
    df = require_not_null(df, REVIEW.required)
    return dedup_by_key(df, [*within, *REVIEW.key])


def clean_users(raw: DataFrame, signup_column: str = "member_since", within: Sequence[str] = ()) -> DataFrame:
    """Unique users with friend count, elite count, engagement and sign-up year.

    Counts are literal: an empty list or ``"None"`` counts as one, NULL as -1.
    Vote, list and compliment columns are dropped before deduplication so
    they never travel through the shuffle.
    """
    if signup_column != "member_since" and signup_column in raw.columns:
        raw = raw.withColumnRenamed(signup_column, "member_since")
    df = conform_raw(raw, USER)
    df = df.select(
        "user_id", "name", "review_count",
        parse_timestamp("member_since").alias("member_since"), "average_stars",
        list_count("friends").alias("nb_friends"),
        list_count("elite").alias("elite_count"),
        engagement("useful", "funny", "cool").alias("engagement"), *within,
        *[c for c in df.columns if c in USER_DROPPED_COLUMNS],
    )
    df = df.withColumn("year_partition", year_of("member_since"))
    df = require_not_null(df, USER.required)
    df = drop_columns(df, USER_DROPPED_COLUMNS)
    return dedup_by_key(df, [*within, *USER.key])


def clean_tips(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Distinct complete tips with a parsed date and its year.

    The date is parsed before deduplication, so two spellings of one
    instant collapse into one tip.
    """
    df = conform_raw(raw, TIP)
    df = df.select(
        "user_id", "business_id", "text", parse_timestamp("date").alias("date"),
        "compliment_count", *within,
    ).withColumn("year", year_of("date"))
    df = require_not_null(df, TIP.required)
    return dedup_rows(df)


def type_checkins(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Typed long-form check-ins by year; no row is removed."""
    df = conform_raw(raw, CHECKIN, must_have=["business_id", "timestamp"])
    ts = parse_timestamp_format("timestamp")
    return df.select("business_id", ts.alias("timestamp"), year_of(ts).alias("year_partition"), *within)


def flatten_checkins(raw: DataFrame, fraction: float = 1.0, seed: int = 0,
                     counts: dict[str, Observation] | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Sample packed check-in lines and emit one (business_id, timestamp) per token.

    Lines are drawn whole by an md5 hash of their business id, so a line's
    check-ins are all kept or all lost and a rerun draws the same lines.
    Lines with a NULL or empty id or date are dropped; the timestamp stays a
    string.  When ``counts`` is given, its ``read``, ``sampled`` and ``kept``
    observations count lines while the result is computed.
    """
    df = conform_raw(raw, WIDE_CHECKIN, must_have=["business_id", "date"])
    df = df.select("business_id", "date", *within)
    if counts is not None:
        df = df.observe(counts["read"], F.count(F.lit(1)).alias("lines"))
    if fraction < 1.0:
        df = df.where(hash_fraction_keep("business_id", fraction, seed))
    else:
        df = df.where(F.col("business_id").isNotNull())
    if counts is not None:
        df = df.observe(counts["sampled"], F.count(F.lit(1)).alias("lines"))
    df = require_non_empty(df, ["business_id", "date"])
    if counts is not None:
        df = df.observe(counts["kept"], F.count(F.lit(1)).alias("lines"))
    return explode_list(df, "date", "timestamp", keep=["business_id", *within])


CLEANERS = {
    "business": clean_businesses,
    "review": clean_reviews,
    "user": clean_users,
    "tip": clean_tips,
    "checkin": type_checkins,
}


# ------------------------------------------------------------ silver jobs


def silver_schema(cleaned: DataFrame, entity: Entity) -> StructType:
    """Schema to read a silver dataset back, partition column included."""
    fields = [f for f in cleaned.schema.fields]
    schema = StructType()
    for f in fields:
        if f.name == entity.partition:
            continue
        schema.add(f.name, f.dataType, True)
    part_type = StringType() if entity.partition == "state" else IntegerType()
    schema.add(entity.partition, part_type, True)
    return schema


def write_silver(cleaned: DataFrame, entity: Entity, path: str, within: Sequence[str] = ()) -> DataFrame:
    """Write cleaned rows partitioned by the entity's column; read them back."""
    partitioned_parquet_sink(cleaned, path, entity.partition)
    return read_silver(cleaned.sparkSession, entity, path, silver_schema(cleaned, entity), within)


def read_silver(spark: SparkSession, entity: Entity, path: str, schema: StructType, within: Sequence[str] = ()) -> DataFrame:
    """Silver rows in the entity's column order, partition values typed."""
    return parquet_scan(spark, path, schema).select(*entity.silver_columns, *within)


def build_silver(raw: DataFrame, entity_name: str, path: str, within: Sequence[str] = ()) -> DataFrame:
    """Run one entity's cleaning and silver write."""
    entity = ENTITIES[entity_name]
    return write_silver(CLEANERS[entity_name](raw, within=within), entity, path, within)


def _silver_query(spark: SparkSession, tables_dir: str, table_name: str, entity_name: str) -> DataFrame:
    session.prepare(spark)
    raw = table(spark, tables_dir, table_name)
    return build_silver(raw, entity_name, session.new_work_dir(spark, f"silver-{entity_name}"))


def business_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean businesses and write them partitioned by state; read back."""
    return _silver_query(spark, tables_dir, "businesses", "business")


def review_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews and write them partitioned by year; read back."""
    return _silver_query(spark, tables_dir, "reviews", "review")


def user_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean users and write them partitioned by sign-up year; read back."""
    return _silver_query(spark, tables_dir, "users", "user")


def tip_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tips and write them partitioned by year; read back."""
    return _silver_query(spark, tables_dir, "tips", "tip")


def checkin_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type check-in events and write them partitioned by year; read back."""
    return _silver_query(spark, tables_dir, "checkin_events", "checkin")


@dataclass
class FlattenResult:
    """Flattened check-ins as written, and the line counts of the run."""

    rows: DataFrame
    lines_read: int
    lines_sampled: int
    lines_kept: int


def checkin_flatten_job(raw: DataFrame, dst: str, fraction: float = 0.05, seed: int = 0) -> FlattenResult:
    """Sample and flatten packed check-ins, write them as JSON lines, count."""
    counts = {k: Observation(f"checkin_flatten_{k}") for k in ("read", "sampled", "kept")}
    flat = flatten_checkins(raw, fraction, seed, counts)
    jsonl_sink(flat, dst)
    rows = raw.sparkSession.read.schema("business_id string, timestamp string").json(dst)
    got = {k: int(o.get.get("lines", 0)) for k, o in counts.items()}
    return FlattenResult(rows, got["read"], got["sampled"], got["kept"])


def checkin_flatten(spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Sample packed check-in lines repeatably and flatten them; read back."""
    session.prepare(spark)
    raw = table(spark, tables_dir, "checkins")
    dst = session.new_work_dir(spark, "checkin-flat")
    return checkin_flatten_job(raw, dst, fraction, seed).rows


def checkin_flatten_counts(spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """The packed check-in lines that one flatten run read, sampled and kept."""
    session.prepare(spark)
    dst = session.new_work_dir(spark, "checkin-flat")
    run = checkin_flatten_job(table(spark, tables_dir, "checkins"), dst, fraction, seed)
    return spark.createDataFrame([(run.lines_read, run.lines_sampled, run.lines_kept)],
                                 "lines_read bigint, lines_sampled bigint, lines_kept bigint")


# -------------------------------------------- cleaned inputs for analytics


def cleaned(spark: SparkSession, tables_dir: str, entity_name: str) -> DataFrame:
    """An entity's silver rows computed in the plan, without writing them."""
    session.prepare(spark)
    table_name = {
        "business": "businesses", "review": "reviews", "user": "users", "tip": "tips",
        "checkin": "checkin_events",
    }[entity_name]
    return CLEANERS[entity_name](table(spark, tables_dir, table_name))


# ------------------------------------------------------- reference SQL
# What each cleaning returns, stated in plain SQL over the raw tables
# (``businesses``, ``reviews``, ``users``, ``tips``, ``checkin_events``).

_REVIEW_OTHERS = sorted(c for c in REVIEW.silver_columns if c != "review_id")
_BUSINESS_OTHERS = sorted(c for c in BUSINESS.silver_columns if c != "business_id")
_USER_OTHERS = sorted(c for c in USER.silver_columns if c != "user_id")

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, text_length,
       engagement, year_partition
FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {nulls_last_order(_REVIEW_OTHERS)}) AS rn
  FROM (
    SELECT review_id, user_id, business_id, CAST(stars AS DOUBLE) AS stars, CAST(useful AS BIGINT) AS useful,
           CAST(funny AS BIGINT) AS funny, CAST(cool AS BIGINT) AS cool, text, d AS date,
           CAST(length(text) AS INTEGER) AS text_length,
           CAST(useful AS BIGINT) + CAST(funny AS BIGINT) + CAST(cool AS BIGINT) AS engagement,
           CAST(year(d) AS INTEGER) AS year_partition
    FROM (SELECT *, {lenient_timestamp('date')} AS d FROM reviews)
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
  )
) WHERE rn = 1
"""

CLEAN_BUSINESSES_SQL = f"""
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count,
       is_open, attributes, categories, hours, state_partition
FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY {nulls_last_order(
      _BUSINESS_OTHERS, {"attributes": ATTRIBUTE_FIELDS, "hours": HOURS_FIELDS})}) AS rn
  FROM (
    SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
           CAST(review_count AS INTEGER) AS review_count,
           CASE WHEN is_open IS NULL THEN NULL ELSE is_open <> 0 END AS is_open,
           attributes, categories, hours, state AS state_partition
    FROM businesses
    WHERE business_id IS NOT NULL AND name IS NOT NULL AND address IS NOT NULL
      AND city IS NOT NULL AND state IS NOT NULL
  )
) WHERE rn = 1
"""

CLEAN_USERS_SQL = f"""
SELECT user_id, name, review_count, member_since, average_stars, nb_friends, elite_count, engagement,
       year_partition
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {nulls_last_order(_USER_OTHERS)}) AS rn
  FROM (
    SELECT user_id, name, CAST(review_count AS BIGINT) AS review_count, m AS member_since,
           CAST(average_stars AS DOUBLE) AS average_stars,
           CAST(coalesce(len(string_split(friends, ',')), -1) AS INTEGER) AS nb_friends,
           CAST(coalesce(len(string_split(elite, ',')), -1) AS INTEGER) AS elite_count,
           CAST(useful AS BIGINT) + CAST(funny AS BIGINT) + CAST(cool AS BIGINT) AS engagement,
           CAST(year(m) AS INTEGER) AS year_partition
    FROM (SELECT *, {lenient_timestamp('member_since')} AS m FROM users)
    WHERE user_id IS NOT NULL AND name IS NOT NULL
  )
) WHERE rn = 1
"""

CLEAN_TIPS_SQL = f"""
SELECT DISTINCT user_id, business_id, text, d AS date, CAST(compliment_count AS BIGINT) AS compliment_count,
       CAST(year(d) AS INTEGER) AS year
FROM (SELECT *, {lenient_timestamp('date')} AS d FROM tips)
WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND text IS NOT NULL
"""

TYPED_CHECKINS_SQL = f"""
SELECT business_id, t AS timestamp, CAST(year(t) AS INTEGER) AS year_partition
FROM (SELECT *, {exact_timestamp('timestamp')} AS t FROM checkin_events)
"""

CHECKIN_FLATTEN_SQL = f"""
SELECT business_id, tok AS timestamp FROM (
  SELECT business_id, {strip_white_space('unnest(string_split(date, \',\'))')} AS tok FROM checkins
  WHERE business_id IS NOT NULL
    AND CAST(('0x' || substr(md5('0:' || business_id), 1, 8)) AS UBIGINT) < 0.05 * 4294967296.0
    AND business_id <> '' AND date IS NOT NULL AND date <> ''
) WHERE tok <> ''
"""

REVIEW_SILVER_SQL = CLEAN_REVIEWS_SQL
USER_SILVER_SQL = CLEAN_USERS_SQL
TIP_SILVER_SQL = CLEAN_TIPS_SQL
CHECKIN_SILVER_SQL = TYPED_CHECKINS_SQL

# Read back from a folder partitioned by state, an empty state is NULL.
BUSINESS_SILVER_SQL = f"""
SELECT business_id, name, address, city, CASE WHEN state = '' THEN NULL ELSE state END AS state,
       postal_code, latitude, longitude, stars, review_count, is_open, attributes, categories, hours,
       state_partition
FROM ({CLEAN_BUSINESSES_SQL})
"""


# ------------------------------------------------------------ silver layout

LAYOUT_TABLES = [("business", "businesses"), ("review", "reviews"), ("user", "users"), ("tip", "tips"),
                 ("checkin", "checkin_events")]


def partition_layout(silver: DataFrame, entity: Entity) -> DataFrame:
    """Rows, files and bytes of each partition of a written silver dataset.

    Read from the files' own metadata columns (path and size), so the check
    costs one scan of the partition column and never reads the data columns.
    """
    part = F.col(entity.partition).cast("string")
    per_file = silver.select(
        part.alias("partition_value"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("bytes"),
    ).groupBy("partition_value", "file").agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"))
    return per_file.groupBy("partition_value").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    ).select(F.lit(entity.name).alias("entity"), "partition_value", "rows", "files", "bytes")


def silver_partition_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five silver datasets and report rows, files and bytes per partition."""
    session.prepare(spark)
    root = session.new_work_dir(spark, "silver-layout")
    out = None
    for entity_name, table_name in LAYOUT_TABLES:
        raw = table(spark, tables_dir, table_name)
        cleaned_rows = CLEANERS[entity_name](raw)
        entity = ENTITIES[entity_name]
        path = f"{root}/{entity_name}"
        partitioned_parquet_sink(cleaned_rows, path, entity.partition)
        written = parquet_scan(spark, path, silver_schema(cleaned_rows, entity))
        layout = partition_layout(written, entity)
        out = layout if out is None else out.unionByName(layout)
    return out
