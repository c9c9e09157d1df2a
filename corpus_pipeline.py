"""Turn raw documents into packed training sequences, one stage after another.

Every stage takes what the one before it kept.  All but the last return the
columns of ``documents``, with ``n_chars`` following the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm import line_dedup, mixing, packing, shingle_join, toxicity
from reviewlake.llm.tables import sent_if_small, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier learned from the labels calls toxic."""
    model = toxicity.learn(toxicity.labelled(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return toxicity.score(docs.select(*COLUMNS), model).where(F.col("score") < toxicity.TOXIC_FROM).drop("score")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line that many documents hold in one of them."""
    kept = line_dedup.drop_shared_lines(docs.select(*COLUMNS))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of every group that shares 80% of its five-word shingles.

    Documents without words are in no group and stay, as do rows that repeat an id.
    """
    joined = shingle_join.join_by_shingles(docs)
    copies = stored(joined.where("component_id <> doc_id").select("doc_id"), "copies")
    return docs.select(*COLUMNS).join(sent_if_small(copies), "doc_id", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources come near their target weights.

    A document comes as often as the mix takes it, rounded; one without words adds nothing and goes.
    """
    mixed = mixing.mix_sources(docs, mixing.word_count())
    times = mixed.where("taken > 0").groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    times = stored(times.where("times > 0"), "times").withColumnRenamed("doc_id", "of_id")
    repeated = docs.join(sent_if_small(times), F.col("doc_id").eqNullSafe(F.col("of_id")))
    return repeated.withColumn("_", F.explode(F.sequence(F.lit(1), "times"))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 2048 tokens.

    Copies of a document are drawn apart by their row, so they spread over the sequences
    (in a small corpus, chance may still bring some together).
    """
    pieces = packing.tokenise(docs, os.environ["TOKENIZER_DIR"]).withColumn("row", F.monotonically_increasing_id())
    return packing.pack(pieces, order_by=("doc_id", "piece", "row")).drop("row")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("shingle_join", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
