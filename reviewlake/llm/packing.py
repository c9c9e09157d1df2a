"""Tokenise documents and pack them into training sequences of one length."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from reviewlake import session

#: How the vocabulary's texts are cut into words before byte pairs are merged.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces that are put in order of length before they are packed; this fills sequences better.
LOOK_AHEAD = 1000
END_MARK, END_MARK_ID = "<|endoftext|>", 50256


def tokenizer_files(folder: str) -> tuple[bytes, str]:
    """The vocabulary file (a base64 token and its id on each line) and the tokenizer file, to be sent to tasks."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks, open(os.path.join(folder, "byte_bpe_50k.json")) as whole:
        return ranks.read(), whole.read()


class Coder:
    """Token ids of texts, made once in each task from the tokenizer's files."""

    def __init__(self, vocabulary: bytes, tokenizer: str):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.quick = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: END_MARK_ID})
        self.tokenizer = tokenizer

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of one text followed by id 0; a null text is empty."""
        try:
            ids = self.quick.encode_to_numpy(text or "", allowed_special={END_MARK})
        except ValueError:
            # The quick encoder gives up on about a million blanks in a row; the same vocabulary's tokenizer does not.
            ids = np.array(Tokenizer.from_str(self.tokenizer).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.append(ids, np.uint32(0)).astype("<u4", copy=False)


def tokenise(documents: DataFrame, tokenizer_dir: str, length: int = 2048,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document in pieces of at most ``length``.

    A longer document is cut from its end, so only its first piece is shorter.
    Returns the id, ``piece`` (from 0), ``start`` (ids before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  A null or
    empty text is the closing id 0 alone.
    """
    files = documents.sparkSession.sparkContext.broadcast(tokenizer_files(tokenizer_dir))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(*files.value)
        for batch in batches:
            rows, number, start, count, data = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = coder.ids(text.as_py())
                cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row), number.append(i), start.append(a), count.append(b - a)
                    data.append(ids[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(count, pa.int64()), pa.array(data, pa.binary())],
                names=["id", "piece", "start", "length", "ids"])

    kind = documents.schema[id_col].dataType.simpleString()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = texts.mapInArrow(pieces, f"id {kind}, piece int, start long, length long, ids binary")
    return out.withColumnRenamed("id", id_col)


class OpenBins:
    """Best fit over a fixed number of open bins.

    A bit per size of free space says where open bins are, so the tightest fit
    is the lowest bit at or above the piece's length.  When no bin fits and all
    are in use, the fullest one is closed.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free, self.bins = 0, [[] for _ in range(capacity + 1)]
        self.in_use, self.made = 0, 0

    def put(self, length: int) -> tuple[int, int]:
        """The bin that takes a piece, and the piece's offset in it."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            if self.in_use == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            space, number = self.capacity, self.made
            self.made += 1
        if space > length:
            self.bins[space - length].append(number)
            self.free |= 1 << (space - length)
            self.in_use += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        number = self.bins[space].pop()
        if not self.bins[space]:
            self.free ^= 1 << space
        self.in_use -= 1
        return number


def pack(pieces: DataFrame, capacity: int = 2048, open_bins: int = 1024, length_col: str = "length",
         order_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Put pieces into as few sequences of ``capacity`` tokens as one pass can.

    Adds ``sequence_id`` and ``offset``, in place of any such input columns; the pieces of a sequence follow each
    other without gaps.  Every partition packs its own pieces in a seeded
    order, a run of ``LOOK_AHEAD`` at a time from long to short, with
    ``open_bins`` sequences open, so memory stays the same for any number of pieces.  A length outside 1 to ``capacity`` is an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length_at = pieces.columns.index(length_col)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column(length_at).to_numpy()
            if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"piece lengths must be 1 to {capacity}")
            places = np.zeros((len(lengths), 2), dtype=np.int64)
            for a in range(0, len(lengths), LOOK_AHEAD):
                longest_first = a + np.argsort(-lengths[a : a + LOOK_AHEAD], kind="stable")
                places[longest_first] = [bins.put(int(x)) for x in lengths[longest_first]]
            columns = [*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "sequence_id", "offset"])

    draw = F.xxhash64(F.lit(11), *order_by)
    mixed = pieces.repartition(draw).sortWithinPartitions(draw, *order_by)
    schema = StructType([*mixed.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return mixed.mapInArrow(place, schema)


def documents_packed(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in packed sequences of 2048 tokens."""
    session.prepare(spark)
    pieces = tokenise(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
