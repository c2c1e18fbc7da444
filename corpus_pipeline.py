"""Turn raw documents into a training mix: filter, clean, deduplicate, decontaminate and weigh.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is written
and read back before the next stage.  All keep the columns of ``documents``; the last adds some.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.decontamination import find_benchmark_passages
from flowlens.llm.line_dedup import drop_repeated_lines
from flowlens.llm.mixing import mix_sources
from flowlens.llm.near_duplicates import near_duplicate_classes
from flowlens.llm.text_quality import quality_of, train_quality
from flowlens.llm.toxicity import toxicity_of, train_toxicity
from flowlens.session import materialize
from flowlens.sources.tables import read_table


LEAST_LEAK = 5  # words; fewer occur in clean texts too


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, with a ``row`` number of its own; ids may repeat or be null."""
    return materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier scores below one half.

    All documents stay if the labels of documents are not of both kinds, as when
    there are none: the classifier then has nothing to tell them apart by.
    """
    model = train_toxicity(docs, read_table(spark, root, "labels"))
    if model.kinds < 2:
        return docs
    return docs.where(toxicity_of(F.col("text"), model) < 0.5)


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the lines that ten or more documents share; ``n_chars`` follows the text.

    A null text becomes an empty one, like that of a document all of whose lines go.
    """
    cleaned = drop_repeated_lines(docs).drop("line_counts")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each near-duplicate class: that with the smallest id, or any with a null id if there is no other."""
    rows = _numbered(docs)
    classes = near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", F.xxhash64("doc.text"), "row")
    kept = classes.join(rows.select("row", order.alias("order")), "row").groupBy("class_id").agg(F.min("order")["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages of five words or more; those with a null or empty text stay."""
    rows = _numbered(docs)
    leaks = find_benchmark_passages(rows.select(F.col("row").alias("doc_id"), "doc.text"), read_table(spark, root, "benchmark"))
    return rows.join(leaks.where(F.col("words") >= LEAST_LEAK).select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def weigh_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in the mix, good texts first, with all their columns and the words ``taken`` from each.

    A document of which more words are taken than its ``size`` is repeated.
    """
    rows = _numbered(docs)
    quality = quality_of(F.col("text"), train_quality(docs, read_table(spark, root, "labels")))
    mix = mix_sources(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), quality=quality, carry=("row",)).where("taken > 0")
    added = mix.select("row", "size", "source_size", "target", "taken")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in added.columns[1:]]
    return rows.join(added, "row").select(*kept, *added.columns[1:])


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("drop repeated lines", clean_lines),
    ("keep one near-duplicate", keep_one_copy),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", weigh_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the mix."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "corpus")
    return docs
