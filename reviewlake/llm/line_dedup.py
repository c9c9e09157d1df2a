"""Drop lines that many documents share, such as menus, banners and licence headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm.tables import sent_if_small, stored

BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def drop_shared_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep a line that many documents hold only in the largest id that holds it.

    Lines are compared by ``line_key``; keys under ``min_chars`` characters are
    never dropped.  The other lines stay in their order, joined by newlines.

    Returns the documents with the text that stays, ``n_lines`` (before
    dropping) and ``n_dropped``; input columns with these names are replaced.
    A null or empty text is one empty line.  Rows that repeat an id count as one document.  A null id counts as
    no document, and its shared lines are dropped.

    Only hashes of long lines are shuffled to count them, and on the map side
    first.  The shared ones are then sent to the documents, so a line that
    every document holds burdens no single task; only if they are too many for
    that do the lines meet by hash.
    """
    others = [c for c in documents.columns if c not in (text_col, "n_lines", "n_dropped")]
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.struct(*others).alias("others"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    lines = texts.select("id", "version", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    long_lines = lines.where(F.char_length("line") >= min_chars).withColumn("key", line_key(F.col("line")))
    long_lines = long_lines.where(F.char_length("key") >= min_chars).select(
        "id", "version", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )
    shared = long_lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
    shared = sent_if_small(stored(shared.where(F.col("n") >= min_documents).drop("n"), "shared-lines"))
    dropped = (
        long_lines.join(shared, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version"))
        .agg(F.collect_set("position").alias("dropped"))
    )
    both = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    parts = texts.join(dropped, both, "left").select(
        "others", F.split("text", "\n").alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.when(F.size("dropped") == 0, F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda p: F.col("lines")[p]), "\n"))
    return parts.select("others.*", text.alias(text_col), F.size("lines").cast("long").alias("n_lines"),
                        F.size("dropped").cast("long").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses, and a digest of the text that stays."""
    session.prepare(spark)
    kept = drop_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
