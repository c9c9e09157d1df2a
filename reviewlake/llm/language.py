"""Tell the language of texts with a string kernel learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm.ngrams import presence, sampled

SIZES, BITS = (1, 2, 3, 4), 15
UNKNOWN = "und"


class Model(NamedTuple):
    languages: tuple[str, ...]
    weights: np.ndarray
    """One column per language for every hashed n-gram."""


def learn(labelled: DataFrame, label_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = 2000, landmarks: int = 256, ridge: float = 1e-2, seed: int = 3) -> Model:
    """Fit one-versus-rest kernel ridge regression on about ``sample_rows`` labelled texts.

    The kernel of two texts is the number of n-grams of 1 to 4 bytes that both
    hold, divided by the geometric mean of how many each holds.  Kernels with
    ``landmarks`` texts of the sample stand for the whole kernel matrix
    (Nystroem).  Every label gets an equal share of the sample.  Null labels and
    texts are left out; without any labelled text the model knows no language.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return Model((), np.zeros((1 << BITS, 0), np.float32))
    languages = tuple(sorted(counts))
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_rows / len(counts) / n))))
    chosen = rows.where(sampled(id_col, share[F.col(label_col)], seed)).select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.packbits(row).tobytes() for table in presence(batch.column(1), SIZES, BITS) for row in table]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.binary())], names=["label", "held"])

    sample = sorted(chosen.mapInArrow(describe, "label string, held binary").collect())
    order = np.random.default_rng(seed).permutation(len(sample))
    packed = np.array([np.frombuffer(sample[i].held, np.uint8) for i in order]).reshape(len(sample), -1)
    answers = np.array([[sample[i].label == name for name in languages] for i in order], dtype=float).reshape(len(sample), -1)
    marks = np.unpackbits(packed[:landmarks], axis=1).astype(np.float32)
    marks /= np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))
    kernel = np.zeros((len(sample), len(marks)))
    for a in range(0, len(sample), 256):
        table = np.unpackbits(packed[a : a + 256], axis=1).astype(np.float32)
        kernel[a : a + 256] = table @ marks.T / np.sqrt(np.maximum(table.sum(axis=1, keepdims=True), 1))
    size, axes = np.linalg.eigh(kernel[: len(marks)])
    whiten = axes / np.sqrt(np.maximum(size, 1e-3))
    features = kernel @ whiten
    fitted = np.linalg.solve(features.T @ features + ridge * len(sample) * np.eye(len(marks)), features.T @ answers)
    return Model(languages, (marks.T @ (whiten @ fitted)).astype(np.float32))


def identify(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document.

    The whole text counts.  Kernels with the landmarks and their weights are
    one matrix product for a batch of texts.  A null text, or one without a
    letter, is ``und`` with score 0.  Columns with the new names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("lang_pred", "score")
    rows = rows.withColumn("_text", F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        languages, weights = shared.value
        column = pa.array(texts, pa.string(), from_pandas=True)
        known = np.array(column.is_valid()) & bool(languages)
        names, scores = np.full(len(column), UNKNOWN, dtype=object), np.zeros(len(column))
        if known.any():
            fits = np.concatenate([t.astype(np.float32) @ weights / np.sqrt(np.maximum(t.sum(axis=1, dtype=np.int64), 1))[:, None]
                                   for t in presence(column, SIZES, BITS)])
            fits = np.clip(fits, 1e-6, 1)
            best = fits.argmax(axis=1)
            names[known] = np.array(languages, dtype=object)[best[known]]
            scores[known] = (fits.max(axis=1) / fits.sum(axis=1))[known]
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return rows.withColumn("_out", predict("_text")).select(*documents.drop("lang_pred", "score").columns, "_out.*")


def held_out(id_col: str = "doc_id") -> Column:
    """Every fourth document by the checksum of its id; models don't learn from these."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    session.prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn(documents.where(~held_out()))
    return identify(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
