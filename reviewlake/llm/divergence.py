"""Audit how far the sources of each language differ in their use of words.

Every source of a language is compared with every other one over all terms of
the language.  The work is a cube of cells: a task owns the terms of one slice
for two blocks of sources.  Each source's counts are sent to the cells of its
blocks, a cell returns partial sums for its pairs of sources, and these are
added up over the slices.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm.tables import runs, stored
from reviewlake.llm.textbytes import LOWER

#: Letters A-Z in lower case and non-ASCII characters make up terms; all else parts them.
TERM_BYTES = bytes(int(LOWER[b]) if chr(b).isalpha() or b >= 128 else 32 for b in range(256))
#: Text whose terms a task counts before it sends the counts on.
COUNTED_BYTES = 64 << 20
#: Sources in a block, and terms in a slice on average.  A cell holds two blocks of one slice.
BLOCK_SOURCES, SLICE_TERMS = 32, 8192

#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * (count + 1) / total)``, three digits at a time so that no product is too large."""
    whole, rest = np.zeros(np.broadcast(count, total).shape, dtype=np.int64), count + 1
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // total, rest % total
    return whole + 1


def share_column(count: str, total: Column) -> Column:
    """The same as ``share``, as a column."""
    return F.call_function("div", (F.col(count) + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)"), total) + 1


def count_terms(documents: DataFrame) -> DataFrame:
    """``n`` occurrences of each term by language and source, and the ``documents`` that hold it; not yet added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, holders, seen = defaultdict(Counter), defaultdict(Counter), 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in occurrences.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms.keys(), pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()),
                     pa.array([holders[lang, source][t] for t in terms], pa.int64())],
                    names=["lang", "source", "term", "n", "documents"])
            occurrences.clear(), holders.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                terms = text.as_buffer().to_pybytes().translate(TERM_BYTES).split()
                occurrences[lang, source].update(terms)
                holders[lang, source].update(set(terms))
                seen += len(text.as_buffer())
                if seen >= COUNTED_BYTES:
                    yield from rows()
                    seen = 0
        yield from rows()

    return documents.mapInArrow(count, "lang string, source string, term string, n long, documents long")


def compare_sources(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Sums of divergences for all ordered pairs of sources within a language.

    ``terms`` has columns source_id, term and n.  ``sources`` has source_id,
    language_id, block and blocks (of the language), slices, size (the
    source's count of terms, plus the terms of its language) and vocabulary
    (terms of its language).  Returns source_id, other_id and value.
    """
    place = ["language_id", "low", "high", "slice"]
    # Sources come to every slice, also where they hold none of its terms.
    present = sources.withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1)"))).withColumns(
        {"term": F.lit(None).cast("string"), "n": F.lit(0).cast("long")})
    counted = terms.join(sources, "source_id").withColumn("slice", F.expr("pmod(xxhash64(term), slices)"))
    rows = counted.unionByName(present).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    rows = rows.select("language_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "slice",
                       "source_id", "block", "size", "vocabulary", "n", "term")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, 4):
            low, high, part, source, block, size, vocabulary, n = (c.to_numpy() for c in cell.columns[1:9])
            ids, first, row = np.unique(source, return_index=True, return_inverse=True)
            term = cell.column("term").dictionary_encode().indices
            held = np.flatnonzero(term.is_valid())
            counts = np.zeros((len(ids), term.drop_null().to_numpy().max(initial=-1) + 1), dtype=np.int64)
            counts[row[held], term.drop_null().to_numpy()] = n[held]
            size, vocabulary, block = size[first], int(vocabulary[0]), block[first]
            if not vocabulary:
                value = np.zeros((len(ids), len(ids)), dtype=np.int64)
            else:
                # Terms that no source of the cell holds differ by the same amount: the first
                # slice takes this amount for all terms, and each slice corrects it for its own.
                p, rare = share(counts, size[:, None]), share(np.zeros_like(size), size)
                value = ((rare[:, None] - rare) ** 2 // rare) * ((vocabulary if part[0] == 0 else 0) - counts.shape[1])
                for other, q in enumerate(p):
                    value[:, other] += ((p - q) ** 2 // q).sum(axis=1)
            pair = ids[:, None] != ids
            if low[0] != high[0]:
                pair &= block[:, None] != block
            a, b = np.nonzero(pair)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(value[a, b])], names=["source_id", "other_id", "value"])

    cells = rows.repartition(*place).sortWithinPartitions(*place)
    parts = cells.mapInArrow(compare, "source_id long, other_id long, value long")
    return parts.groupBy("source_id", "other_id").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, min_documents: int = 3, top_terms: int = 200,
                  lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Rank, for each source of a language, the other sources and the terms that it differs in most.

    Terms are runs of letters A-Z, in lower case, and of any characters beyond
    ASCII.  A language keeps the terms that ``min_documents`` of its rows hold.
    A term's share is its count plus one, over the count of all kept terms plus
    their number, in billionths.  Two shares p and q diverge by
    ``floor((p - q) ** 2 / q)``.

    Returns lang, source, part, item, value and rank.  In part ``pair`` the item
    is another source of the language, the value its divergence over all kept
    terms.  In part ``term`` the item is one of the ``top_terms`` terms that the
    source uses more than its language does.  Ties are in order of the item.
    A null text, language or source is empty; every row counts as a document.
    """
    documents = documents.select(*(F.coalesce(c, F.lit("")).alias(name) for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))))
    by_term = Window.partitionBy("lang", "term")
    # Counts meet by language and term once; both sums below use that partitioning.
    counts = count_terms(documents).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    counts = counts.withColumns({
        "everywhere": F.sum("n").over(by_term), "documents": F.sum("documents").over(by_term),
        "first": F.row_number().over(by_term.orderBy("source")) == 1})
    kept = stored(counts.where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")

    by_language = Window.partitionBy("lang")
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("first").alias("firsts"))
    sources = documents.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.monotonically_increasing_id().alias("source_id"),
        F.coalesce(F.sum("firsts").over(by_language), F.lit(0)).alias("vocabulary"),
        F.coalesce(F.sum("n").over(by_language), F.lit(0)).alias("everywhere"),
        F.row_number().over(by_language.orderBy("source")).alias("number"), F.count(F.lit(1)).over(by_language).alias("sources"))
    sources = stored(sources, "sources").select(
        "lang", "source", "source_id", F.min("source_id").over(by_language).alias("language_id"), "vocabulary",
        (F.col("n") + F.col("vocabulary")).alias("size"), (F.col("everywhere") + F.col("vocabulary")).alias("language_size"),
        F.expr(f"(number - 1) div {BLOCK_SOURCES}").alias("block"), F.expr(f"(sources - 1) div {BLOCK_SOURCES} + 1").alias("blocks"),
        F.expr(f"vocabulary div {SLICE_TERMS} + 1").alias("slices"))
    sources = stored(sources, "numbered-sources")

    known = kept.join(sources.select("lang", "source", "source_id", "size", "language_size"), ["lang", "source"])
    pairs = compare_sources(known.select("source_id", "term", "n"), sources.drop("lang", "source", "language_size"))
    names = sources.select("lang", "source", "source_id")
    pairs = pairs.join(names, "source_id").join(names.select(F.col("source_id").alias("other_id"), F.col("source").alias("item")), "other_id")

    p, q = share_column("n", F.col("size")), share_column("everywhere", F.col("language_size"))
    terms = known.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = terms.withColumn("value", F.expr("(p - q) * (p - q) div q"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    pairs = pairs.withColumn("part", F.lit("pair")).select(*columns, rank)
    terms = terms.withColumn("part", F.lit("term")).select(*columns, rank).where(F.col("rank") <= top_terms)
    return pairs.unionByName(terms)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ from each other and from their language."""
    session.prepare(spark)
    return audit_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
