"""Find known licence texts by the digest of their canonical form.

Texts that differ only in case, punctuation, white space, copyright lines or
spelling variants have the same canonical form.  A document is looked up as a
whole and line by line, since many carry a one-line licence notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.license_texts import LICENSE_TEXTS
from flowlens.sources.tables import read_table

# Spelling variants that do not change a licence's meaning, after lower-casing and removal of punctuation.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfil": "fulfill",
    "initialisation": "initialization",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "modelled": "modeled",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "organisations": "organizations",
    "per cent": "percent",
    "recognised": "recognized",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright\b(?!\s+(?:holder|owner|notice|law|license)s?\b)|\(c\)|©)[^\n]*$|^[^\p{L}\n]*all rights reserved\.?\s*$"


def canonical(text: Column) -> Column:
    """Lower-case words of the text, single-spaced, without copyright lines and with one spelling each."""
    plain = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    plain = F.trim(F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " "))
    spaced = F.concat(F.lit(" "), plain, F.lit(" "))
    for variant, usual in SPELLINGS.items():
        spaced = F.replace(spaced, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(spaced)


def known_digests(spark: SparkSession, texts: dict[str, list[str]] = LICENSE_TEXTS) -> DataFrame:
    """(license, digest, words) of each known text."""
    rows = [(name, text) for name, variants in texts.items() for text in variants]
    form = spark.createDataFrame(rows, "license string, text string").withColumn("form", canonical(F.col("text")))
    return form.select("license", F.sha2("form", 256).alias("digest"), F.length("form").alias("chars")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, line, license): each document or line of it whose whole text is a known licence text.

    ``line`` counts from 1 and is null where the whole document is the licence
    text.  A null, empty or purely decorative text matches nothing.  A line that
    occurs twice is listed twice; rows with equal ids are separate documents.
    Reads ``doc_id`` and ``text`` only.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "unit")).select(
        "doc_id", (F.col("at") + 1).alias("line"), "unit")
    whole = texts.where(F.instr("text", "\n") > 0).select("doc_id", F.lit(None).cast("int").alias("line"), F.col("text").alias("unit"))
    units = lines.union(whole).select("doc_id", "line", F.sha2(canonical(F.col("unit")), 256).alias("digest"))
    return units.join(F.broadcast(known.select("license", "digest")), "digest").select("doc_id", "line", "license")


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and texts found in the documents."""
    return scan_licenses(read_table(spark, root, "documents"), known_digests(spark))
