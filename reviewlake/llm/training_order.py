"""Write token sequences in a keyed random order, as shards that are read in sequence.

A shard is a file of records of one size: the ids of one sequence as
little-endian unsigned 16-bit numbers, and a newline byte.  Record ``i`` starts
at byte ``i * record_bytes(length)``, so a reader that stopped goes on from any
place without reading what came before.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm.packing import Coder, tokenizer_files
from reviewlake.llm.textbytes import mix

ROUNDS = 6


def record_bytes(length: int) -> int:
    return 2 * length + 1


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of ``range(size)`` puts each index.

    A Feistel network permutes the next even power of two; an index that lands
    at or beyond ``size`` is sent through it again until it falls inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for i in range(ROUNDS):
            left, right = right, left ^ (mix(right ^ np.uint64((key * ROUNDS + i) % 2**63 << 1)) & mask)
        return left << half | right

    place = network(index.astype(np.uint64))
    while (outside := place >= size).any():
        place[outside] = network(place[outside])
    return place.astype(np.int64)


def sequences(documents: DataFrame, tokenizer_dir: str, key: int, length: int, shard_bytes: int,
              text_col: str = "text") -> DataFrame:
    """Token sequences of all texts with their ``shard`` and their ``place`` in the keyed order.

    Every partition joins its texts, each closed by id 0, and cuts the stream
    into sequences; its last one is filled up with id 0.  Before any text is
    tokenised, a count of bytes gives the most sequences that a partition can
    hold.  Partitions take turns in that range of indexes, so each sequence has
    an index of its own as soon as it is cut, and the permutation spreads them.
    """
    texts = documents.select(F.coalesce(text_col, F.lit("")).alias("text"))
    held = texts.groupBy(F.spark_partition_id().alias("p")).agg(F.sum(F.octet_length("text") + 1).alias("bytes"))
    most = held.agg(F.max("p"), F.max("bytes"), F.sum("bytes")).first()
    partitions, per_partition = (most[0] or 0) + 1, -(-(most[1] or 0) // length) + 1
    size, shards = partitions * per_partition, max(1, (most[2] or 0) // shard_bytes)
    files = documents.sparkSession.sparkContext.broadcast(tokenizer_files(tokenizer_dir))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, partition, done = Coder(*files.value), TaskContext.get().partitionId(), 0
        rest = np.zeros(0, dtype="<u2")

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal done
            n = len(ids) // length
            if done + n > per_partition or partition >= partitions:
                raise RuntimeError("the input's partitions changed between two reads; checkpoint it first")
            place = permute((np.arange(n) + done) * partitions + partition, size, key)
            done += n
            data = [ids[i : i + length].tobytes() for i in range(0, n * length, length)]
            return pa.RecordBatch.from_arrays(
                [pa.array(place * shards // size, pa.int64()), pa.array(place), pa.array(data, pa.binary())], names=["shard", "place", "ids"])

        for batch in batches:
            for start in range(0, len(batch), 500):
                ids = [coder.ids(text.as_py()).astype("<u2") for text in batch.column(0)[start : start + 500]]
                stream = np.concatenate([rest, *ids])
                whole = len(stream) // length * length
                rest = stream[whole:]
                yield rows(stream[:whole])
        if len(rest):
            yield rows(np.concatenate([rest, np.zeros(length - len(rest), dtype="<u2")]))

    return texts.mapInArrow(cut, "shard long, place long, ids binary")


def write_shards(documents: DataFrame, path: str, tokenizer_dir: str, key: int = 1, length: int = 2048,
                 shard_bytes: int = 32 << 20, text_col: str = "text") -> None:
    """Write all texts as shards of fixed-size records under the new folder ``path``.

    A shard covers one range of the keyed order and is written by one task, in
    order.  ``shard_bytes`` is the text that a shard holds on average.  A null
    or empty text is the closing id 0 alone; without rows there is no record.
    """
    rows = sequences(documents, tokenizer_dir, key, length, shard_bytes, text_col)
    # The text writer copies the bytes of a string as they are and ends each with a newline.
    records = rows.repartition("shard").sortWithinPartitions("shard", "place").select("shard", F.col("ids").cast("string"))
    records.write.partitionBy("shard").text(path)


def read_shards(spark: SparkSession, path: str, length: int = 2048, from_slot: int = 0) -> DataFrame:
    """Sequences from slot ``from_slot`` on: ``slot``, ``shard``, ``position`` in the shard, and ``ids``.

    Slots count through all shards.  Shards that end before ``from_slot`` are not opened.
    """
    size = record_bytes(length)
    schema = "slot long, shard long, position long, ids binary"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    if "shard" not in files.columns:  # no sequence was written
        return spark.createDataFrame([], schema)
    ahead = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("shard", (F.col("length") / size).cast("long").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("first"), "n")
    open_from = starts.where(F.col("first") + F.col("n") > from_slot).agg(F.min("shard")).first()[0]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = content.as_buffer()
                for a in range(max(0, from_slot - first), len(data) // size, 1000):
                    place = np.arange(a, min(a + 1000, len(data) // size))
                    ids = [data.slice(int(i) * size, size - 1).to_pybytes() for i in place]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place + first), pa.array(np.full(len(place), shard)), pa.array(place), pa.array(ids, pa.binary())],
                        names=["slot", "shard", "position", "ids"])

    # A number for each file is small enough to send to every task.
    kept = files.where(F.col("shard") >= F.lit(open_from)).join(F.broadcast(starts), "shard").select("shard", "first", "content")
    return kept.mapInArrow(records, schema)


def documents_in_training_order(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Shards of all documents in a keyed order, read back as one row per sequence."""
    session.prepare(spark)
    path = session.new_work_dir(spark, "training-order")
    write_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return read_shards(spark, path)
