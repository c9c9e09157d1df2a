"""Score texts for toxicity with a linear classifier of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm.language import held_out
from reviewlake.llm.ngrams import ngrams, sampled
from reviewlake.llm.tables import sent_if_small
from reviewlake.llm.textbytes import steps

SIZES, BITS = (4, 5, 6), 18
#: A score from which a text counts as toxic.
TOXIC_FROM = 0.3


class Model(NamedTuple):
    places: np.ndarray
    """For every hashed n-gram its place among the weights, or -1."""
    weights: np.ndarray
    bias: float


def marks(texts: pa.Array, places: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """Which of ``count`` chosen n-grams each text holds."""
    for _, bounds, data in steps(texts):
        held = np.zeros((len(bounds) - 1, count), dtype=np.uint8)
        for row, gram in ngrams(data, bounds, SIZES, BITS):
            place = places[gram]
            some = place >= 0
            held[row[some], place[some]] = 1
        yield held


def logistic(features: np.ndarray, answers: np.ndarray, penalty: float, rounds: int = 12) -> np.ndarray:
    """Weights and, last, the bias of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features), np.float32)])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None].astype(np.float32)).T @ x + np.diag(ridge), x.T @ (answers - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def learn(examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_rows: int = 16000, features: int = 512, penalty: float = 1.0, seed: int = 5) -> Model:
    """Fit on about ``sample_rows`` labelled texts (label 1: toxic).

    Each n-gram's presence is scaled by its naive Bayes log-count ratio: how
    much more often toxic texts hold it than others.  The ``features`` n-grams
    that tell the classes apart best enter a ridge logistic regression on these
    scaled values.  Null labels and texts are left out.  Without texts of both
    classes, every score is the share of toxic ones, or 0.
    """
    rows = examples.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    total = rows.count()
    rows = rows.where(sampled(id_col, min(1.0, sample_rows / max(total, 1)), seed)).select(
        (F.col(label_col) == 1).alias("toxic"), F.col(text_col).alias("text")).repartition(8, "text").cache()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros((2, 1 << BITS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), range(len(batch))):
                texts[int(toxic)] += 1
                for _, bounds, data in steps(batch.column(1).slice(text, 1)):
                    grams = [gram for _, gram in ngrams(data, bounds, SIZES, BITS)]
                    if grams:
                        seen[int(toxic), np.unique(np.concatenate(grams))] += 1
        some = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), *(pa.array(np.append(seen[i, some], texts[i])) for i in (0, 1))],
                                         names=["gram", "clean", "toxic"])

    counts = rows.mapInArrow(tally, "gram long, clean long, toxic long").groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = counts.toPandas().sort_values("gram")
    texts = counts[counts.gram < 0][["clean", "toxic"]].sum()
    places = np.full(1 << BITS, -1, dtype=np.int32)
    if not texts.clean or not texts.toxic:
        rows.unpersist()
        return Model(places, np.zeros(0), 20.0 if texts.toxic else -20.0)
    counts = counts[counts.gram >= 0]
    clean, toxic = ((counts[c].to_numpy() + 1) / (texts[c] + 2) for c in ("clean", "toxic"))
    best = np.argsort(-((toxic - clean) ** 2 / (toxic + clean)), kind="stable")[:features]
    places[counts.gram.to_numpy()[best]] = np.arange(len(best))
    ratio = np.log(toxic / clean)[best]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.packbits(row).tobytes() for table in marks(batch.column(1), places, len(ratio)) for row in table]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.binary())], names=["toxic", "held"])

    sample = sorted(rows.mapInArrow(describe, "toxic boolean, held binary").collect())
    rows.unpersist()
    held = np.unpackbits(np.array([np.frombuffer(r.held, np.uint8) for r in sample]), axis=1)[:, : len(ratio)]
    w = logistic(held * ratio.astype(np.float32), np.array([r.toxic for r in sample], dtype=float), penalty)
    return Model(places, w[:-1] * ratio, float(w[-1]))


def score(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score``: how likely the whole text is toxic, from 0 to 1.

    A null text counts as empty.  A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(texts):
        import pandas as pd

        places, weights, bias = shared.value
        column = pa.array(texts, pa.string(), from_pandas=True)
        sums = [bias + held @ weights for held in marks(column, places, len(weights))]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(sums), -30, 30))) if sums else np.zeros(0))

    return documents.withColumn("score", judge(text_col))


def labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a toxicity label that a model may learn from."""
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    return documents.select("doc_id", "text").join(sent_if_small(labels), "doc_id").where(~held_out())


def documents_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    session.prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn(labelled(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    documents = documents.select("doc_id", held_out().alias("held_out"), "text")
    return score(documents, model).drop("text").withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
