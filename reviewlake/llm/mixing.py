"""Mix sources to target weights by apportioning equal blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.llm.tables import stored

#: The weights of the sources in code point order, over and over.
WEIGHTS = (5, 2, 1)
#: Blocks that even a small corpus is dealt in, so that small sources get some.
LEAST_BLOCKS = 10_000
#: Sources whose part of the plan is sent to every task; with more, documents meet it by source.
PLAN_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]++"


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target``: the words that each source should give, by its weight.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    The targets add up to all sizes.  A target stops at ``max_repeats`` times
    its source's size, and what is over goes to the others by weight, until
    none is above.  Sources in the order in which they reach their limit make
    this one pass: the level (words per weight) is the first that the next
    source's limit allows.
    """
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(limit / F.col("weight"), "source")
    reached = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total, weights = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    level = (total - F.coalesce(F.sum(limit).over(reached), F.lit(0))) / (
        weights - F.coalesce(F.sum("weight").over(reached), F.lit(0)))
    levels = sources.withColumn("limit", limit).withColumn("level", level)
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), F.col("source"), F.col("level").alias("level")))).over(everything)
    return levels.withColumn("level", fits["level"]).select(
        *sources.columns, F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


def shard_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Whole blocks that each shard takes from each source, by the highest quotients.

    A source's next block has the quotient ``target / (2 * blocks so far + 1)``
    (Sainte-Lague), and the highest one always comes next.  The first blocks of
    every length of that sequence are the apportionment for that length, so
    each shard gets the next equal run of it.  A run's end leaves every source
    with its quotient to a common divisor, rounded.  Rounding moves the sum over
    all sources by at most half a block each, which bounds the divisor from both
    sides; only the blocks between the bounds are ranked, about two per source.
    """
    everything = Window.partitionBy()
    runs = targets.withColumn("total", F.sum("target").over(everything)).withColumn("half", F.count(F.lit(1)).over(everything) / 2)
    runs = runs.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    runs = runs.withColumn("seats", F.floor(F.floor(F.col("total") / block_words) * F.col("shard") / shards))
    share = F.when(F.col("total") > 0, F.col("target") / F.col("total")).otherwise(F.lit(0.0))
    rounded = lambda seats: F.floor(share * F.greatest(seats, F.lit(0)) + 0.5)
    runs = runs.withColumn("sure", rounded(F.col("seats") - F.col("half"))).withColumn("most", rounded(F.col("seats") + F.col("half")))
    runs = runs.withColumn("left", F.col("seats") - F.sum("sure").over(Window.partitionBy("shard")))
    ranked = runs.withColumn("block", F.explode(F.sequence("sure", "most"))).withColumn("open", F.col("block") < F.col("most"))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("shard").orderBy(
        F.desc("open"), F.desc(F.col("target") / (2 * F.col("block") + 1)), "source", "block")))
    won = F.count_if(F.col("open") & (F.col("rank") <= F.col("left")))
    blocks = ranked.groupBy("source", "shard").agg((F.first("sure") + won).alias("upto"))
    before = F.lag("upto", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return blocks.select("source", "shard", (F.col("upto") - before).alias("blocks"))


def mix_sources(documents: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, block_words: int = 64,
                shards: int = 16, max_repeats: int = 3, seed: int = 7, slices: int = 4096,
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Choose how many words of every document a mix of the sources takes.

    Each source's documents stand in a seeded order, and its words form equal
    blocks in that order.  One shard after the other takes as many blocks as its
    quota says; past the source's last word it starts again.  So a document is
    taken as often as the passes over it, and only a document at the end of a
    quota is split between shards or taken in part.

    Returns the id, ``size``, ``source_size``, ``target``, ``taken`` and
    ``shards`` (the shards that take words of the document, and how many).  An
    empty document has size 0 and gives nothing.  A null source is a source of
    its own, last in order.  Rows that repeat an id are separate documents.

    Blocks have ``block_words`` words, or fewer in a small corpus, which has
    ``LEAST_BLOCKS`` blocks if it has as many words.

    A hot source is summed in ``slices`` ranges of its seeded order, never in
    one task.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col), size)
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("long").alias("size"), draw.alias("draw")
    ).withColumn("slice", F.shiftrightunsigned("draw", 40) % slices)
    counted = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).checkpoint()
    sources = counted.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.array(*map(F.lit, weights))[place])
    targets = source_targets(weighted, max_repeats).checkpoint()
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    block_words = max(1, min(block_words, words // LEAST_BLOCKS))
    quotas = shard_quotas(targets, block_words, shards).withColumn("upto", F.sum("blocks").over(Window.partitionBy("source").orderBy("shard")))
    quotas = quotas.groupBy(F.col("source").alias("q_source")).agg(F.sort_array(F.collect_list(F.struct("shard", "upto"))).alias("ends"))
    words_upto = F.transform("ends", lambda e: F.least(e.upto * block_words, F.col("source_size") * max_repeats))
    plan = stored(targets.join(quotas, F.col("source").eqNullSafe(F.col("q_source"))).select(
        F.col("source").alias("p_source"), "source_size", "target", words_upto.alias("ends")), "mix-plan")
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select(F.col("source").alias("s_source"), F.col("slice").alias("s_slice"),
                            F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_start"))
    within = Window.partitionBy("source", "slice").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("s_source")) & (F.col("slice") == F.col("s_slice")))
        .join(F.broadcast(plan) if plan.count() <= PLAN_ROWS else plan, F.col("source").eqNullSafe(F.col("p_source")))
    )
    place = F.col("slice_start") + F.col("ahead")

    def words_for(end: Column, shard: Column) -> Column:
        start = F.when(shard > 0, F.col("ends")[F.greatest(shard - 1, F.lit(0))]).otherwise(0)
        at = [place + i * F.col("source_size") for i in range(max_repeats)]
        words = sum(F.greatest(F.lit(0), F.least(a + F.col("size"), end) - F.greatest(a, start)) for a in at)
        return F.struct((shard + 1).alias("shard"), words.cast("long").alias("words"))

    dealt = placed.withColumn("shards", F.filter(F.transform("ends", words_for), lambda s: s.words > 0))
    taken = F.aggregate("shards", F.lit(0).cast("long"), lambda total, s: total + s.words)
    return dealt.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"), "shards")


def word_count(text: str = "text") -> Column:
    """Number of words between blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def documents_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), word_count())
