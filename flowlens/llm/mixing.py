"""Mix sources to target weights, the better documents of each source first.

Efraimidis-Spirakis sampling: a document's key is an exponential draw divided by
its quality weight.  Ordering a source by these keys is a weighted draw without
replacement, so a prefix of that order fills a word budget.  Whole epochs of a
source come before the prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.text_quality import quality_of, train_quality
from flowlens.session import materialize
from flowlens.sources.tables import read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SLICES = 4096  # parts in which the key order of a source is summed
LEAST_WEIGHT = 0.1  # of the poorest document in the draw; the best weighs 1 more


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size): the sizes' total shared out by weight.

    Sources take the weights in turn, by code point, null last.  A target stops
    at ``max_epochs`` times the source's size; what is over goes to the others
    by weight.  The table has one row per source, so one task orders it.
    """
    everything = Window.partitionBy(F.lit(0))
    named = everything.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(turn, ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    # Sources reach their limit in the order of limit / weight; the level at which the rest share is the first that fits.
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = ranked.withColumn("level", level)
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    return (levels.withColumn("level", F.first(fits, ignorenulls=True).over(whole))
            .withColumn("target", F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = MAX_EPOCHS,
                quality: Column | None = None, seed: int = 42, carry: tuple[str, ...] = ()) -> DataFrame:
    """How many words a mix takes from each document: ``doc_id, source, size, source_size, target, taken``.

    Reads ``doc_id``, ``source`` and ``text``; other columns are not read unless
    ``quality`` (0 or more, 1 without it) names them or ``carry`` lists them to be returned too.  Documents of
    higher quality tend to come first in the draw.  ``taken`` is the document's size
    times the epochs it appears in; the document at which the source's budget
    ends is taken up to there.  A null text has size 0 and is never taken; a null
    source is a source; rows with equal ids are separate documents.  The draw depends on ``seed``, the ids and their
    quality only.  Sizes and keys are written once, without the texts, for the sums and the draw to read.
    """
    weight = F.coalesce(F.lit(1.0) if quality is None else quality, F.lit(0.0)) + LEAST_WEIGHT
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = (docs.select(*carry, "doc_id", "source", word_count(F.col("text")).alias("size"), weight.alias("weight"))
             .withColumn("key", -F.log(uniform) / F.col("weight")).drop("weight"))
    sized = materialize(sized, "sizes").withColumn("slice", F.floor((1 - F.exp(-F.col("key") / 2)) * SLICES))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    totals = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs)
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("offset", F.coalesce(F.sum("slice_size").over(running), F.lit(0))).drop("slice_size")

    a, b = offsets.alias("a"), totals.alias("b")
    budget = (a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")))
              .select(F.col("a.source").alias("of"), F.col("a.slice").alias("part"), "offset", "source_size", "target"))
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(budget, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))))
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-9)
    rest = F.col("target") - epochs * F.col("source_size")
    drawn = F.greatest(F.lit(0), F.least(F.col("size"), F.round(rest - F.col("offset") - F.col("before"))))
    return placed.select(*carry, "doc_id", "source", "size", "source_size", F.col("target").cast("double").alias("target"),
                         (F.col("size") * epochs + drawn).cast("long").alias("taken"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources are mixed 1 : 2 : 3 in turn, good texts first."""
    docs = read_table(spark, root, "documents")
    quality = quality_of(F.col("text"), train_quality(docs, read_table(spark, root, "labels")))
    return mix_sources(docs, quality=quality).select("doc_id", "size", "source_size", "target", "taken", "source")
