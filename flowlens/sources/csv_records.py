"""CSV records of large files, read in pieces that many tasks share.

Spark cuts a file into blocks of lines.  A line break inside quotes belongs to its field,
so a block cannot tell by itself where records begin.  It counts its quotes and lines, and
totals over the blocks before it tell whether it starts inside quotes, and how many records
came before.  Only blocks where a record spans lines are put in order line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import materialize

# A field and the comma before it: quoted text, where a quote is written twice, or all up to the next comma.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of each file with their ``block`` and place in it; ``odd`` tells that a line opens or closes quotes."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # Written once, as a second reading may cut the files into other blocks.
    return materialize(lines.withColumns({"odd": quotes % 2 == 1, "blank": F.col("value").isin("", "\r")}), "csv_lines")


def csv_records(lines: DataFrame) -> DataFrame:
    """``source_file, record, text`` of each record of ``csv_lines``, numbered from 1 in each file.

    Blank lines between records are no records.  Quotes that a file never closes hold
    all that follows them.
    """
    key = ["source_file", "block"]
    blocks = lines.groupBy(*key).agg(F.min("at").alias("first"), F.count("*").alias("lines"), F.count_if("odd").alias("quotes"),
                                     F.count_if(F.expr("odd or blank")).alias("special"))
    # Lines of special blocks, with whether quotes are open before them if none were at the block's start.
    in_block = Window.partitionBy(*key).orderBy("at")
    special = lines.join(blocks.where("special > 0").select(*key), key, "left_semi")
    special = special.withColumn("opened", (F.count_if("odd").over(in_block) - F.col("odd").cast("int")) % 2)
    counted = special.groupBy(*key).agg(F.count_if(F.expr("opened = 0 and not blank")).alias("if_closed"), F.count_if(F.expr("opened = 1 and not blank")).alias("if_open"))
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.join(counted, key, "left").withColumn("open", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    begun = F.when(F.col("open") == 0, F.coalesce("if_closed", "lines")).otherwise(F.coalesce("if_open", F.lit(0)))
    blocks = materialize(blocks.withColumn("begun", begun).withColumn("earlier", F.coalesce(F.sum("begun").over(before), F.lit(0))), "csv_blocks")

    simple = lines.join(blocks.where("special = 0 and open = 0").select(*key, "first", "earlier"), key).select(
        "source_file", (F.col("earlier") + F.col("at") - F.col("first") + 1).alias("record"), F.col("value").alias("text"))
    mixed = lines.join(blocks.where("special > 0 or open = 1").select(*key, "open", "earlier"), key)
    inside = (F.col("open") + F.count_if("odd").over(in_block) - F.col("odd").cast("int")) % 2 == 1
    mixed = mixed.withColumn("inside", inside).where("inside or not blank")
    mixed = mixed.withColumn("record", F.col("earlier") + F.count_if(F.expr("not inside")).over(in_block))
    joined = mixed.groupBy("source_file", "record").agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
    return simple.union(joined.select("source_file", "record", F.array_join("parts.value", "\n")))


def fields(text: Column) -> Column:
    """The fields of a record as they are written, quotes included."""
    text = F.regexp_replace(text, r"\r\z", "")
    return F.when(F.contains(text, F.lit('"')), F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))).otherwise(F.split(text, ",", -1))


def value(field: Column) -> Column:
    """The text that a field stands for; null for an empty field without quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).when(field != "", field)


def columns_by_name(records: DataFrame, names: list[str]) -> tuple[DataFrame, list[str]]:
    """Each record below its file's header with the ``names`` as text columns, and the names that no header has.

    ``line_no`` counts a file's records from 1, without the header.  A column that a
    file lacks is null there.
    """
    headers = records.where("record = 1").select(
        F.col("source_file").alias("of"), F.transform(fields(F.regexp_replace("text", "^﻿", "")), lambda f: F.trim(value(f))).alias("header"))
    places = materialize(headers.select("of", F.array(*[F.array_position("header", F.lit(n)) for n in names]).alias("places")), "csv_headers")
    present = places.select(F.posexplode("places").alias("k", "place")).groupBy("k").agg(F.max("place").alias("place")).where("place > 0")
    missing = sorted(set(range(len(names))) - {r["k"] for r in present.collect()})
    rows = records.where("record > 1").join(places, F.col("source_file") == F.col("of")).select(
        "source_file", (F.col("record") - 1).alias("line_no"), fields(F.col("text")).alias("fields"), "places")
    cells = [value(F.get("fields", F.get("places", F.lit(k)).cast("int") - 1)).alias(n) for k, n in enumerate(names)]
    return rows.select("source_file", "line_no", *cells), [names[k] for k in missing]
