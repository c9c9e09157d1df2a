"""Landed files whose values look unlike those that came before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.functions.routing import base_name, route_by_keyword
from reviewlake.sources import landing as L
from reviewlake.sources.files import table

#: Scale of the two-sample Kolmogorov-Smirnov bound at a level of one percent.
ONE_PERCENT = 1.628


def measured_values(lines: DataFrame) -> DataFrame:
    """How often each file holds each number, and each length of a string, in its records' top-level fields."""
    fields = L.records(lines).select("generation", F.explode(F.col("rec").cast("map<string,variant>")).alias("field", "v"))
    kind = F.schema_of_variant("v")
    number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    read = fields.select(
        "generation", "field", F.when(number, "value").when(kind == "STRING", "length").alias("measure"),
        F.when(number, F.try_variant_get("v", "$", "double"))
        .when(kind == "STRING", F.char_length(F.try_variant_get("v", "$", "string")).cast("double")).alias("x"))
    return read.where("x is not null").groupBy("generation", "field", "measure", "x").agg(F.count(F.lit(1)).alias("times"))


def distances_to_earlier(values: DataFrame, files: DataFrame) -> DataFrame:
    """The Kolmogorov-Smirnov distance of each file's values to those of all earlier files of its entity.

    ``values`` come from ``measured_values``; ``files`` has ``generation``,
    ``entity`` and ``place`` (0, 1, ... in order of time within the entity).

    The files before place ``p`` are a block for each bit that is set in ``p``.
    So a value goes once to every bit: where its file's bit is set, it looks up
    the values of the block before it; elsewhere its file is part of that block
    for others.  This takes a logarithmic number of rows for a value instead of
    one for every later file.  Shares between a file's own values are constant,
    so the greatest difference lies at one of these values or just below it.
    """
    files = files.withColumn("bits", F.greatest(F.length(F.bin(F.max("place").over(Window.partitionBy("entity")))), F.lit(1)))
    rows = values.join(files, "generation").withColumn("bit", F.explode(F.sequence(F.lit(0), F.col("bits") - 1)))
    shifted = F.call_function("shiftright", "place", "bit")
    rows = rows.withColumns({"asks": shifted % 2 == 1, "block": F.call_function("shiftright", shifted, F.lit(1))})
    group = Window.partitionBy("entity", "field", "measure", "bit", "block")
    given = F.when(~F.col("asks"), F.col("times")).otherwise(0)
    below = F.coalesce(F.sum(given).over(group.orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    equal = Window.partitionBy("entity", "field", "measure", "bit", "block", "x")
    rows = rows.withColumns({"upto": below, "same": F.sum(given).over(equal), "all": F.sum(given).over(group)})
    key = ["entity", "generation", "field", "measure"]
    met = rows.where("asks").groupBy(*key, "x").agg(
        F.first("times").alias("times"), F.sum("upto").alias("upto"), F.sum("same").alias("same"), F.sum("all").alias("n_before"))
    own = Window.partitionBy(*key)
    met = met.where("n_before > 0").withColumns({
        "n": F.sum("times").over(own), "own": F.sum("times").over(own.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    at = F.abs(F.col("own") / F.col("n") - F.col("upto") / F.col("n_before"))
    under = F.abs((F.col("own") - F.col("times")) / F.col("n") - (F.col("upto") - F.col("same")) / F.col("n_before"))
    return met.groupBy(*key).agg(F.first("n").alias("n"), F.first("n_before").alias("n_before"), F.max(F.greatest(at, under)).alias("distance"))


def compare_loads(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Judge every field of every landed export by how its values differ from earlier files."""
    files = L.object_versions(events).where(F.col("name").endswith(".json")).select(
        "generation", "time_created", route_by_keyword(F.lower(base_name("name"))).alias("entity")).where("entity is not null")
    in_time = Window.partitionBy("entity").orderBy("time_created", "generation")
    files = files.select("generation", "entity", (F.row_number().over(in_time) - 1).alias("place"))
    found = distances_to_earlier(measured_values(lines.join(files, "generation", "left_semi")), files)
    bound = ONE_PERCENT * F.sqrt(1 / F.col("n") + 1 / F.col("n_before"))
    return found.select("generation", "field", "measure", "entity", "n", "n_before", "distance", (F.col("distance") > bound).alias("unusual"))


def unusual_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of landed files whose numbers or text lengths look unlike those of earlier files."""
    session.prepare(spark)
    return compare_loads(table(spark, tables_dir, "landed_files"), table(spark, tables_dir, "file_lines"))
