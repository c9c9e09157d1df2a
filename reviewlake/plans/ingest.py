"""Ingest jobs: routing, auditing, landing and refreshing from landed files.

The landing store is given as object events and the lines of each object
version.  Lines are classified and parsed inside the JVM (see
``reviewlake.functions.jsonlines``); routing is a column expression on each
object name.  The driver only ever sees per-entity decisions (at most five
paths and counts), never data.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.functions import jsonlines as J
from reviewlake.functions.columns import engagement, parse_timestamp, text_length
from reviewlake.functions.routing import (
    LANDING_PREFIX,
    base_name,
    landed_entity,
    route_by_keyword,
    route_by_name,
)
from reviewlake.functions.sqltext import lenient_timestamp
from reviewlake.plans import entities as E
from reviewlake.plans import warehouse as W
from reviewlake.sources import landing as L
from reviewlake.sources.files import json_scan, read_dataset, table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landed_files")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "file_lines")


# ----------------------------------------------------------------- routing


def route_names(events: DataFrame, prefix: str = "export_") -> DataFrame:
    """Both routing decisions for every distinct object name."""
    names = events.select("name").distinct()
    base = base_name("name")
    return names.select(
        "name",
        base.alias("base"),
        F.col("name").startswith(LANDING_PREFIX).alias("in_landing"),
        route_by_keyword(F.lower(base)).alias("by_keyword"),
        route_by_name(base, prefix).alias("by_name"),
    )


def route_landed_files(spark: SparkSession, tables_dir: str, prefix: str = "export_") -> DataFrame:
    """Which entity every landed name refreshes, by keyword and by exact name."""
    session.prepare(spark)
    return route_names(_events(spark, tables_dir), prefix)


# ------------------------------------------------------ line-level auditing


def quarantine_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Malformed lines with the name of their object."""
    stats = L.line_stats(lines).where("malformed")
    names = versions.select("generation", "name")
    return stats.join(names, "generation", "left").select("generation", "line_no", "name", "line")


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside every malformed landed line, with its file, in its own folder."""
    session.prepare(spark)
    versions = L.object_versions(_events(spark, tables_dir))
    bad = quarantine_lines(_lines(spark, tables_dir), versions)
    dst = session.new_work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(dst)
    return spark.read.schema("generation bigint, line_no bigint, name string, line string").parquet(dst)


def audit_versions(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Per JSON object version: routed entity and line counts.

    Lines are counted per generation first (a partial aggregate), then
    joined to the versions, so a huge object never moves whole.
    """
    json_versions = versions.where(F.col("name").endswith(".json"))
    stats = L.line_stats(lines).groupBy("generation").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if("blank").alias("lines_blank"),
        F.count_if("malformed").alias("lines_malformed"),
        F.sum("records").alias("records"),
    )
    out = json_versions.join(stats, "generation", "left")
    return out.select(
        "generation",
        "name",
        route_by_keyword(F.lower(base_name("name"))).alias("entity"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("lines_read", "lines_blank", "lines_malformed", "records")],
    )


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed entity and read, blank, malformed and usable line counts per file."""
    session.prepare(spark)
    versions = L.object_versions(_events(spark, tables_dir))
    return audit_versions(versions, _lines(spark, tables_dir))


# ------------------------------------------------------------------ landing


LANDING_REPORT_SCHEMA = "generation bigint, name string, status string, lines bigint"


def land_files(spark: SparkSession, events: DataFrame, lines: DataFrame, bronze: str,
               report_dir: str) -> DataFrame:
    """Land new JSON objects in bronze; skip names already landed.

    Versions are considered in order of creation time, then generation.
    The first version of a name not yet in bronze is landed; every other
    version is skipped, even when its content changed.  The report is
    written before bronze changes, so it describes this run exactly.
    """
    versions = L.object_versions(events).where(F.col("name").endswith(".json"))
    known = L.landed_names(spark, bronze).withColumn("known", F.lit(True))
    firsts = L.first_per(versions, "name", ["time_created", "generation"])
    counts = lines.groupBy("generation").agg(F.count(F.lit(1)).alias("lines"))
    report = (
        firsts.join(known, "name", "left")
        .join(counts, "generation", "left")
        .select(
            "generation",
            "name",
            F.when(F.col("first") & F.col("known").isNull(), F.lit("landed"))
            .otherwise(F.lit("skipped"))
            .alias("status"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )
    report.write.mode("overwrite").parquet(report_dir)
    report = spark.read.schema(LANDING_REPORT_SCHEMA).parquet(report_dir)
    landed = report.where(F.col("status") == "landed").select("generation", "name")
    L.append_to_bronze(lines.join(landed, "generation", "inner"), bronze, landed)
    return report


def land_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy new JSON objects into an empty bronze area; report landed and skipped."""
    session.prepare(spark)
    root = session.new_work_dir(spark, "landing")
    return land_files(spark, _events(spark, tables_dir), _lines(spark, tables_dir),
                      f"{root}/bronze", f"{root}/reports/run-1")


# ------------------------------------------------------- parsing reviews


def parse_review_records(recs: DataFrame, keep: list[str]) -> DataFrame:
    """Typed review fields from VARIANT records, strictly by JSON type."""
    rec = F.col("rec")
    return recs.select(
        *keep,
        J.string_field(rec, "review_id").alias("review_id"),
        J.string_field(rec, "user_id").alias("user_id"),
        J.string_field(rec, "business_id").alias("business_id"),
        J.number_field(rec, "stars").alias("stars"),
        J.integer_field(rec, "useful").alias("useful"),
        J.integer_field(rec, "funny").alias("funny"),
        J.integer_field(rec, "cool").alias("cool"),
        J.string_field(rec, "text").alias("text"),
        J.string_field(rec, "date").alias("date"),
    )


def review_versions(versions: DataFrame) -> DataFrame:
    """JSON object versions whose name routes to reviews by keyword."""
    base = F.lower(base_name("name"))
    return versions.where(base.endswith(".json") & (route_by_keyword(base) == "review"))


def parse_landed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review records from the lines of landed review files."""
    session.prepare(spark)
    versions = review_versions(L.object_versions(_events(spark, tables_dir))).select("generation")
    lines = _lines(spark, tables_dir).join(versions, "generation", "left_semi")
    recs = L.records(lines)
    return parse_review_records(recs, ["generation", "line_no", F.col("item").cast("int").alias("item")])


# ------------------------------------------------------- incremental merge


MERGED_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date",
    "text_length", "engagement", "source_generation",
]

MERGED_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, useful bigint, "
    "funny bigint, cool bigint, text string, date timestamp, text_length int, engagement bigint, "
    "source_generation bigint, time_created timestamp, line_no bigint, item int"
)


def merge_review_files(spark: SparkSession, events: DataFrame, lines: DataFrame, table_dir: str,
                       run_id: str) -> DataFrame:
    """Upsert the records of new review files into a review table by review_id.

    Each stored row keeps the ordering key of its record (file creation time,
    generation, line, item), and the newest record per id wins.  Merging is
    one decomposable aggregation over the stored rows and the new records,
    so it gives the same table whatever order files are processed in, and a
    rerun over processed versions changes nothing.  The table is rewritten
    as a new snapshot folder; the processed-version log is appended.
    """
    log_dir = f"{table_dir}/_versions"
    snapshots = f"{table_dir}/snapshots"
    base = F.lower(base_name("name"))
    versions = L.object_versions(events).where(base.contains("review") & base.endswith(".json"))
    done = read_dataset(spark, log_dir, "generation bigint")
    new_versions = versions.join(done, "generation", "left_anti").select("generation", "time_created")
    recs = L.records(lines.join(new_versions.select("generation"), "generation", "left_semi"))
    parsed = parse_review_records(recs, ["generation", "line_no", "item"])
    parsed = parsed.join(new_versions, "generation")
    parsed = parsed.where(
        F.col("review_id").isNotNull() & F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    )
    date = parse_timestamp("date")
    fresh = parsed.select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
        date.alias("date"), text_length("text").alias("text_length"),
        engagement("useful", "funny", "cool").alias("engagement"),
        F.col("generation").alias("source_generation"), "time_created", "line_no",
        F.col("item").cast("int").alias("item"),
    )
    current = _current_snapshot(spark, snapshots)
    both = fresh.unionByName(current) if current is not None else fresh
    order = F.struct("time_created", "source_generation", "line_no", "item")
    payload = F.struct(*[c for c in both.columns if c != "review_id"])
    merged = both.groupBy("review_id").agg(F.max_by(payload, order).alias("p")).select("review_id", "p.*")
    out = f"{snapshots}/run={run_id}"
    merged.write.mode("overwrite").parquet(out)
    new_versions.select("generation").write.mode("append").parquet(log_dir)
    return spark.read.schema(MERGED_SCHEMA).parquet(out)


def _current_snapshot(spark: SparkSession, snapshots: str) -> DataFrame | None:
    df = read_dataset(spark, snapshots, MERGED_SCHEMA + ", run string", ["run"])
    latest = df.agg(F.max("run")).first()[0]
    if latest is None:
        return None
    return df.where(F.col("run") == latest).drop("run")


def review_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed review files into one table keyed by review_id."""
    session.prepare(spark)
    table_dir = session.new_work_dir(spark, "review-merge")
    merged = merge_review_files(spark, _events(spark, tables_dir), _lines(spark, tables_dir),
                                table_dir, "00001")
    return merged.select(*MERGED_COLUMNS)


def business_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses of the newest landed export, read as a JSON file with an inferred schema.

    The file's lines are stored as they landed.  Spark's JSON reader finds the
    fields, nested ones included, and widens their types over all records;
    they are then cleaned like any export, and ``attributes`` and ``hours`` stay
    structs.  This shows what a file holds that no fixed schema foresaw, at the
    price of one more pass over it.
    """
    session.prepare(spark)
    newest = default_arrival(_events(spark, tables_dir)).select("generation")
    path = session.new_work_dir(spark, "json-export")
    _lines(spark, tables_dir).join(F.broadcast(newest), "generation", "left_semi").select("line").write.text(path)
    return E.clean_businesses(json_scan(spark, path))


# ---------------------------------------------------- entity refresh jobs


def entity_records(lines: DataFrame, entity: str, within: Sequence[str] = ()) -> DataFrame:
    """Raw entity rows from the lines of objects, ready for its cleaner; ``within`` names line columns to keep.

    Check-in records holding a packed ``date`` list and no ``timestamp``
    are flattened (unsampled) into long form first.
    """
    recs = L.records(lines, keep=list(within) or ["generation"])
    if entity == "checkin":
        rec = F.col("rec")
        wide = L.has_field(rec, "date") & ~L.has_field(rec, "timestamp")
        base = recs.select(
            J.loose_field(rec, "business_id", "string").alias("business_id"),
            J.loose_field(rec, "timestamp", "string").alias("timestamp"),
            J.loose_field(rec, "date", "string").alias("date"),
            wide.alias("wide"), *within,
        )
        long_rows = base.where(~F.col("wide")).select("business_id", "timestamp", *within)
        wide_rows = E.flatten_checkins(base.where(F.col("wide")).select("business_id", "date", *within), 1.0, within=within)
        return long_rows.unionByName(wide_rows)
    entity_spec = E.ENTITIES[entity]
    return L.typed_fields(recs, entity_spec.raw_fields, keep=list(within))


def needed_fields(entity: str) -> dict[str, Column]:
    """The fields that the entity cannot do without, and whether a record (``rec``) has them."""
    rec = F.col("rec")
    needed = {c: L.has_field(rec, c) for c in E.ENTITIES[entity].required or ["business_id"]}
    if entity == "checkin":
        needed["timestamp"] = L.has_field(rec, "timestamp") | L.has_field(rec, "date")
    return needed


def require_fields(recs: DataFrame, entity: str) -> None:
    """Raise if a field that the entity cannot do without is in none of the records."""
    needed = needed_fields(entity)
    found = recs.agg(*(F.coalesce(F.bool_or(c), F.lit(False)).alias(name) for name, c in needed.items())).first()
    missing = [name for name in needed if not found[name]]
    if missing:
        raise E.MissingColumnError(f"{entity} file lacks required fields {missing}")


def complete_files(recs: DataFrame, entity: str) -> DataFrame:
    """The generations whose records have, between them, all fields that the entity cannot do without."""
    needed = needed_fields(entity)
    found = recs.groupBy("generation").agg(*(F.bool_or(c).alias(name) for name, c in needed.items()))
    return found.where(" and ".join(f"`{name}`" for name in needed)).select("generation")


def refresh_from_file(spark: SparkSession, lines: DataFrame, generation: int, entity: str,
                      lake: W.Lake) -> int:
    """Replace one entity's silver and gold with one object's records.

    A file in which a required field never occurs fails before any write.
    """
    return refresh_from_lines(lines.where(F.col("generation") == F.lit(generation)), entity, lake)


def refresh_from_lines(own: DataFrame, entity: str, lake: W.Lake) -> int:
    """Replace one entity's silver and gold with the records of one file's lines."""
    require_fields(L.records(own), entity)
    gold = W.refresh_entity(entity_records(own, entity), entity, lake)
    return gold.count()


def refresh_from_bronze(spark: SparkSession, name: str, entity: str, lake: W.Lake) -> int:
    """Replace one entity's silver and gold with one stored file, reading only its partition."""
    stored = L.read_bronze(spark, lake.bronze).where(F.col("source_name") == name)
    return refresh_from_lines(stored, entity, lake)


FOLDER_REPORT_SCHEMA = "name string, generation bigint, entity string, status string, gold_rows bigint"


def refresh_folder(spark: SparkSession, events: DataFrame, lines: DataFrame, lake: W.Lake,
                   prefix: str = "export_", exclude: list[str] | None = None) -> DataFrame:
    """Take every recognised file of the landing folder through to gold.

    The folder holds each top-level JSON name at its latest version.  Names
    route by exact name; per entity the latest file wins and rebuilds silver
    and gold, the others are superseded, and unrecognised names are skipped.
    Entities without a file keep their gold.  Silver is built from the file
    as bronze holds it, so new content under a landed name changes neither.
    The (at most five) entity rebuilds are independent and are submitted as
    concurrent Spark jobs.  A file that never holds a required field is
    reported as failed; its entity keeps its gold and the others go on.
    """
    versions = L.object_versions(events)
    folder = L.select_input_files(versions, exclude=exclude)
    folder = L.latest_per(folder, "name", ["time_created", "generation"]).where("latest")
    folder = folder.withColumn("entity", route_by_name("file_name", prefix))
    folder = L.latest_per(folder, "entity", ["time_created", "generation", "name"], out="winner")
    # One row per folder file, used by landing, the entity loop and the report.
    session.ensure_checkpoint_dir(spark)
    folder = folder.checkpoint(eager=True)
    report_dir = f"{lake.root}/reports/folder-refresh"
    land_files(spark, events.join(folder.select("generation"), "generation", "left_semi"), lines,
               lake.bronze, f"{lake.root}/reports/landing")
    winners = [
        (r["entity"], r["name"])
        for r in folder.where(F.col("entity").isNotNull() & F.col("winner"))
        .select("entity", "name").collect()
    ]
    def refreshed(name: str, entity: str) -> tuple[str, str, int]:
        try:
            return entity, "loaded", refresh_from_bronze(spark, name, entity, lake)
        except E.MissingColumnError:
            return entity, "failed", spark.table(lake.gold_table(entity)).count()

    with W.static_overwrite(spark), ThreadPoolExecutor(max_workers=max(1, len(winners))) as pool:
        outcomes = [f.result() for f in [pool.submit(refreshed, name, e) for e, name in winners]]
    counts = spark.createDataFrame(outcomes, "entity string, outcome string, rows bigint")
    report = folder.join(counts, "entity", "left").select(
        "name",
        "generation",
        "entity",
        F.when(F.col("entity").isNull(), F.lit("skipped"))
        .when(F.col("winner"), F.col("outcome"))
        .otherwise(F.lit("superseded"))
        .alias("status"),
        F.when(F.col("winner") & F.col("entity").isNotNull(), F.coalesce("rows", F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("gold_rows"),
    )
    report.write.mode("overwrite").parquet(report_dir)
    return spark.read.schema(FOLDER_REPORT_SCHEMA).parquet(report_dir)


def folder_refresh(spark: SparkSession, tables_dir: str, prefix: str = "export_",
                   exclude: list[str] | None = None) -> DataFrame:
    """Refresh bronze, silver and gold from a snapshot of the landing folder."""
    session.prepare(spark)
    lake = W.new_lake(spark, "folder-refresh")
    return refresh_folder(spark, _events(spark, tables_dir), _lines(spark, tables_dir), lake,
                          prefix, exclude)


REBUILD_SCHEMA = "entity string, name string, generation bigint, status string, gold_rows bigint"


def rebuild_from_bronze(spark: SparkSession, events: DataFrame, lake: W.Lake, prefix: str = "export_") -> DataFrame:
    """Rebuild every entity that has a file in bronze, from its newest stored file.

    The landing events only tell when the stored versions were created.  An
    entity whose file never holds a required field fails and keeps its gold;
    the others go on.
    """
    landed = L.landed_versions(spark, lake.bronze)
    created = L.object_versions(events).select("generation", "time_created")
    files = L.select_input_files(landed.join(created, "generation")).withColumn("entity", route_by_name("file_name", prefix))
    newest = files.where(F.col("entity").isNotNull()).groupBy("entity").agg(
        F.max(F.struct("time_created", "generation", "name")).alias("file"))
    report = []
    for entity, file in newest.collect():  # an entity each
        try:
            status, rows = "loaded", refresh_from_bronze(spark, file.name, entity, lake)
        except E.MissingColumnError:
            status, rows = "failed", spark.table(lake.gold_table(entity)).count()
        report.append((entity, file.name, file.generation, status, rows))
    return spark.createDataFrame(report, REBUILD_SCHEMA)


def lake_rebuild_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all files in bronze, then rebuild silver and gold from what is stored there."""
    session.prepare(spark)
    lake = W.new_lake(spark, "bronze-rebuild")
    events = _events(spark, tables_dir)
    land_files(spark, events, _lines(spark, tables_dir), lake.bronze, f"{lake.root}/reports/landing")
    return rebuild_from_bronze(spark, events, lake)


# ------------------------------------------------------------ schema drift


def field_kind(value: Column) -> Column:
    """The kind of one JSON value; NULL for a JSON null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit(None))
        .when(kind == "BIGINT", "bigint")
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "double")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "struct")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("string")
    )


def inferred_fields(recs: DataFrame) -> DataFrame:
    """Each file's field paths with the type that fits all values, and how many records fill them.

    Objects are entered one level at a time, so there are as many passes as
    the deepest record has levels.
    """
    level = recs.select("generation", F.lit(None).cast("string").alias("parent"), F.col("rec").alias("value"))
    levels = []
    while not levels or not level.isEmpty():
        fields = level.select("generation", "parent", F.explode(F.col("value").cast("map<string,variant>")).alias("name", "value"))
        fields = fields.select("generation", F.concat_ws(".", "parent", "name").alias("path"), "value", field_kind(F.col("value")).alias("kind"))
        levels.append(fields.where("kind is not null").groupBy("generation", "path").agg(
            F.when(F.min("kind") == F.max("kind"), F.min("kind"))
            .when(F.bool_and(F.col("kind").isin("bigint", "double")), "double")
            .otherwise("string").alias("type"),
            F.count(F.lit(1)).alias("filled"),
        ))
        level = fields.where("kind = 'struct'").select("generation", F.col("path").alias("parent"), "value")
    return reduce(DataFrame.unionByName, levels)


def schema_drift(events: DataFrame, lines: DataFrame) -> DataFrame:
    """The inferred fields of every export file, compared with the entity's file before it."""
    files = L.object_versions(events).where(F.col("name").endswith(".json")).select(
        "generation", "time_created", route_by_keyword(F.lower(base_name("name"))).alias("entity"))
    files = files.where(F.col("entity").isNotNull())
    fields = inferred_fields(L.records(lines.join(files, "generation", "left_semi"))).join(files, "generation")
    before = F.lag("type").over(Window.partitionBy("entity", "path").orderBy("time_created", "generation"))
    change = F.when(before.isNull(), "new").when(before == F.col("type"), "same").otherwise("retyped")
    return fields.select("generation", "path", "entity", "type", "filled", change.alias("change"))


def landed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of each landed export that are new or changed their type since earlier files."""
    session.prepare(spark)
    return schema_drift(_events(spark, tables_dir), _lines(spark, tables_dir))


class UnroutableFileError(ValueError):
    """A landed file name matches no entity."""


ARRIVAL_REPORT_SCHEMA = "generation bigint, name string, entity string, gold_rows bigint"


def refresh_arrival(spark: SparkSession, event: dict, lines: DataFrame, lake: W.Lake) -> DataFrame:
    """Rebuild one entity's silver and gold from one arrived file, given by its generation, name and entity.

    A name outside the landing folder does nothing; a name that matches no
    entity is an error.
    """
    name = event["name"]
    if not name.startswith(LANDING_PREFIX):
        return spark.createDataFrame([], ARRIVAL_REPORT_SCHEMA)
    entity = event["entity"]
    if entity is None:
        raise UnroutableFileError(f"no entity for {name!r}")
    rows = refresh_from_file(spark, lines, event["generation"], entity, lake)
    return spark.createDataFrame([(event["generation"], name, entity, rows)], ARRIVAL_REPORT_SCHEMA)


def default_arrival(events: DataFrame, name: str = "json_file/export_business.json") -> DataFrame:
    """The latest version of the business export."""
    return events.where(F.col("name") == name).orderBy(F.col("time_created").desc(), F.col("generation").desc()).limit(1)


def file_arrival_refresh(spark: SparkSession, tables_dir: str, generation: int | None = None) -> DataFrame:
    """Rebuild the entity of one arrived landing file (default: the latest business export)."""
    session.prepare(spark)
    events = _events(spark, tables_dir)
    chosen = default_arrival(events) if generation is None else events.where(F.col("generation") == generation)
    row = chosen.select("generation", "name", landed_entity("name").alias("entity")).first()
    if row is None:
        return spark.createDataFrame([], ARRIVAL_REPORT_SCHEMA)
    lake = W.new_lake(spark, "arrival")
    return refresh_arrival(spark, row.asDict(), _lines(spark, tables_dir), lake)


# ------------------------------------------------------ cleaning report


OUTCOMES = ["kept", "missing_required", "duplicate"]


def loss_counts(raw: DataFrame, entity: str) -> DataFrame:
    """Rows kept and removed (missing required values, duplicates) for one entity."""
    spec = E.ENTITIES[entity]
    conformed = E.conform_raw(raw, spec)
    missing = F.lit(False)
    for c in spec.required:
        missing = missing | F.col(c).isNull()
    cleaned = E.CLEANERS[entity](raw)
    totals = conformed.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(missing).alias("missing")
    ).select(
        F.explode(F.array(
            F.struct(F.lit("missing_required").alias("outcome"), F.col("missing").alias("rows")),
            F.struct(F.lit("duplicate").alias("outcome"), (F.col("total") - F.col("missing")).alias("rows")),
            F.struct(F.lit("kept").alias("outcome"), F.lit(0).cast("bigint").alias("rows")),
        )).alias("o")
    ).select("o.*")
    kept = cleaned.agg(F.count(F.lit(1)).alias("kept")).select(
        F.explode(F.array(
            F.struct(F.lit("kept").alias("outcome"), F.col("kept").alias("rows")),
            F.struct(F.lit("duplicate").alias("outcome"), (-F.col("kept")).alias("rows")),
        )).alias("o")
    ).select("o.*")
    return (
        totals.unionByName(kept)
        .groupBy("outcome").agg(F.sum("rows").cast("bigint").alias("rows"))
        .select(F.lit(entity).alias("entity"), "outcome", "rows")
    )


def cleaning_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, raw rows kept and removed for missing values or duplication."""
    session.prepare(spark)
    parts = [
        loss_counts(table(spark, tables_dir, t), e)
        for e, t in [("business", "businesses"), ("review", "reviews"), ("user", "users"),
                     ("tip", "tips"), ("checkin", "checkin_events")]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out




# ------------------------------------------------------- reference SQL

_BASE = "regexp_extract(name, '[^/]*$')"
_KEYWORD = ("CASE WHEN lower({b}) LIKE '%business%' THEN 'business' WHEN lower({b}) LIKE '%review%' THEN 'review' "
            "WHEN lower({b}) LIKE '%tip%' THEN 'tip' WHEN lower({b}) LIKE '%user%' THEN 'user' "
            "WHEN lower({b}) LIKE '%checkin%' THEN 'checkin' END")

ROUTE_LANDED_FILES_SQL = f"""
SELECT name, base, starts_with(name, 'json_file/') AS in_landing,
       {_KEYWORD.format(b='base')} AS by_keyword,
       CASE WHEN contains(base, 'checkin_opti') THEN 'checkin'
            WHEN stem IN ('business', 'review', 'tip', 'user', 'checkin') THEN stem END AS by_name
FROM (
  SELECT name, base,
         CASE WHEN ends_with(p, '.json') THEN p[1:length(p) - 5] ELSE p END AS stem
  FROM (
    SELECT name, base, CASE WHEN starts_with(base, 'export_') THEN base[8:] ELSE base END AS p
    FROM (SELECT DISTINCT name, {_BASE} AS base FROM landed_files)
  )
)
"""

CLEANING_LOSS_REPORT_SQL = f"""
WITH counts AS (
  SELECT 'business' AS entity, count(*) AS total,
         count(*) FILTER (WHERE business_id IS NULL OR name IS NULL OR address IS NULL OR city IS NULL
                          OR state IS NULL) AS missing,
         (SELECT count(*) FROM ({E.CLEAN_BUSINESSES_SQL})) AS kept FROM businesses
  UNION ALL
  SELECT 'review', count(*), count(*) FILTER (WHERE review_id IS NULL OR user_id IS NULL OR business_id IS NULL),
         (SELECT count(*) FROM ({E.CLEAN_REVIEWS_SQL})) FROM reviews
  UNION ALL
  SELECT 'user', count(*), count(*) FILTER (WHERE user_id IS NULL OR name IS NULL),
         (SELECT count(*) FROM ({E.CLEAN_USERS_SQL})) FROM users
  UNION ALL
  SELECT 'tip', count(*), count(*) FILTER (WHERE business_id IS NULL OR user_id IS NULL OR text IS NULL),
         (SELECT count(*) FROM ({E.CLEAN_TIPS_SQL})) FROM tips
  UNION ALL
  SELECT 'checkin', count(*), 0, count(*) FROM checkin_events
)
SELECT entity, 'kept' AS outcome, CAST(kept AS BIGINT) AS rows FROM counts
UNION ALL SELECT entity, 'missing_required', CAST(missing AS BIGINT) FROM counts
UNION ALL SELECT entity, 'duplicate', CAST(total - missing - kept AS BIGINT) FROM counts
"""

LAND_NEW_FILES_SQL = """
WITH v AS (SELECT generation, any_value(name) AS name, min(time_created) AS t FROM landed_files
           WHERE ends_with(name, '.json') GROUP BY 1),
f AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY t, generation) AS k FROM v)
SELECT generation, name, CASE WHEN k = 1 THEN 'landed' ELSE 'skipped' END AS status,
       CAST((SELECT count(*) FROM file_lines l WHERE l.generation = f.generation) AS BIGINT) AS lines
FROM f
"""

LINE_CLASS_SQL = """
SELECT generation, line_no, line, blank, j,
       CASE WHEN ok THEN json_type(j) END AS t,
       CASE WHEN ok AND json_type(j) = 'ARRAY'
            THEN len(list_filter(json_type(j, '$[*]'), lambda x: x <> 'OBJECT')) = 0 END AS all_objects,
       CASE WHEN ok AND json_type(j) = 'ARRAY' THEN json_array_length(j) END AS n
FROM (
  SELECT generation, line_no, line,
         regexp_full_match(line, '[\\s\\pZ\\x{85}\\x{0B}]*') AS blank,
         coalesce(json_valid(line), false) AS ok,
         CASE WHEN coalesce(json_valid(line), false) THEN line ELSE 'null' END AS j
  FROM file_lines
)
"""

_LINE_KINDS = f"""
SELECT generation, line_no, line, blank,
       NOT blank AND NOT coalesce(t = 'OBJECT' OR (t = 'ARRAY' AND all_objects), false) AS malformed,
       CASE WHEN t = 'OBJECT' THEN 1 WHEN t = 'ARRAY' AND all_objects THEN n ELSE 0 END AS records
FROM ({LINE_CLASS_SQL})
"""

INGEST_AUDIT_SQL = f"""
WITH v AS (SELECT generation, any_value(name) AS name FROM landed_files GROUP BY 1),
k AS (SELECT generation, count(*) AS lines_read, count(*) FILTER (WHERE blank) AS lines_blank,
             count(*) FILTER (WHERE malformed) AS lines_malformed, sum(records) AS records
      FROM ({_LINE_KINDS}) GROUP BY 1)
SELECT generation, name,
       {_KEYWORD.format(b=_BASE)} AS entity,
       CAST(coalesce(lines_read, 0) AS BIGINT) AS lines_read, CAST(coalesce(lines_blank, 0) AS BIGINT) AS lines_blank,
       CAST(coalesce(lines_malformed, 0) AS BIGINT) AS lines_malformed, CAST(coalesce(records, 0) AS BIGINT) AS records
FROM v LEFT JOIN k USING (generation)
WHERE ends_with(name, '.json')
"""

MALFORMED_LINE_QUARANTINE_SQL = f"""
SELECT generation, line_no, v.name, line
FROM ({_LINE_KINDS}) k LEFT JOIN (SELECT generation, any_value(name) AS name FROM landed_files GROUP BY 1) v
  USING (generation)
WHERE malformed
"""


def typed_json_sql(field: str, kind: str) -> str:
    """A record field by its JSON type: string, number or integer (digits allowed)."""
    t = f"json_type(rec, '$.{field}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(rec, '$.{field}') END AS {field}"
    if kind == "number":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract(rec, '$.{field}') AS DOUBLE) END AS {field}")
    text = f"json_extract_string(rec, '$.{field}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(rec, '$.{field}') AS BIGINT) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({text}, '[0-9]+') THEN try_cast({text} AS BIGINT) "
            f"END AS {field}")


_REVIEW_FIELD_KINDS = [("review_id", "string"), ("user_id", "string"), ("business_id", "string"),
                       ("stars", "number"), ("useful", "integer"), ("funny", "integer"), ("cool", "integer"),
                       ("text", "string"), ("date", "string")]

def _review_records_sql(version_filter: str) -> str:
    """Typed review records of the object versions ``version_filter`` keeps."""
    return f"""
WITH v AS (SELECT generation, lower({_BASE}) AS b FROM (SELECT generation, any_value(name) AS name
           FROM landed_files GROUP BY 1)),
rv AS (SELECT generation FROM v WHERE {version_filter}),
k AS (SELECT * FROM ({LINE_CLASS_SQL}) WHERE generation IN (SELECT generation FROM rv)),
recs AS (
  SELECT generation, line_no, 0 AS item, j AS rec FROM k WHERE t = 'OBJECT'
  UNION ALL
  SELECT generation, line_no, i - 1 AS item, json_extract(j, '$[' || (i - 1) || ']') AS rec
  FROM (SELECT *, unnest(range(1, CAST(n AS BIGINT) + 1)) AS i FROM k WHERE t = 'ARRAY' AND all_objects AND n > 0)
)
SELECT generation, line_no, CAST(item AS INTEGER) AS item,
       {", ".join(typed_json_sql(f, kind) for f, kind in _REVIEW_FIELD_KINDS)}
FROM recs
"""


PARSE_LANDED_REVIEWS_SQL = _review_records_sql(f"ends_with(b, '.json') AND {_KEYWORD.format(b='b')} = 'review'")

REVIEW_INCREMENTAL_MERGE_SQL = f"""
WITH recs AS ({_review_records_sql("ends_with(b, '.json') AND contains(b, 'review')")}),
t AS (SELECT generation, min(time_created) AS tc FROM landed_files GROUP BY 1),
latest AS (
  SELECT * FROM recs JOIN t USING (generation)
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY tc DESC, generation DESC, line_no DESC, item DESC) = 1
)
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text,
       {lenient_timestamp('date')} AS date, CAST(length(text) AS INTEGER) AS text_length,
       useful + funny + cool AS engagement, generation AS source_generation
FROM latest
"""
