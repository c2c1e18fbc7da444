"""Flow rows whose 39 measurements are equal: contradicting labels and leaks between splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.frames import join_facts
from flowlens.functions.values import normalized
from flowlens.schema import FEATURES, IDENTITY, TARGET

PRINT = ["print_1", "print_2"]


def with_fingerprint(flows: DataFrame, features=FEATURES) -> DataFrame:
    """Add a 128-bit fingerprint of the features.

    It is equal where all features are: null equals null, NaN equals NaN and 0.0 equals
    -0.0, while null differs from NaN and from every number.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in features])  # hashes skip nulls
    values = [normalized(c) for c in features]
    return flows.withColumns({name: F.xxhash64(F.lit(seed), nulls, *values) for seed, name in enumerate(PRINT)})


def label_conflicts(lines: DataFrame) -> DataFrame:
    """Rows whose measurements were also recorded under another label.

    ``group_rows`` counts the rows with these measurements, ``label_rows`` those with this
    label too, and ``labels`` lists the group's labels.  Rows without a label take no part.
    """
    rows = with_fingerprint(lines.where(F.col(TARGET).isNotNull())).select(*IDENTITY, TARGET, *PRINT)
    by_label = rows.groupBy(*PRINT, TARGET).agg(F.count(F.lit(1)).alias("label_rows"))
    groups = by_label.groupBy(*PRINT).agg(F.sum("label_rows").alias("group_rows"), F.sort_array(F.collect_list(TARGET)).alias("labels"))
    facts = by_label.join(groups.where(F.size("labels") > 1), PRINT)
    return join_facts(rows, facts, [*PRINT, TARGET], IDENTITY).select(*IDENTITY, TARGET, "group_rows", "label_rows", "labels")


_SAME = ", ".join(f'"{c}" + 0.0' for c in FEATURES)
LABEL_CONFLICTS_SQL = f"""
WITH f AS (SELECT source_file, line_no, label, md5(concat_ws('|', {", ".join(f"coalesce(CAST({x} AS VARCHAR), 'null')" for x in _SAME.split(", "))})) AS fp
           FROM (SELECT DISTINCT ON (source_file, line_no) * FROM flow_records) WHERE label IS NOT NULL),
g AS (SELECT fp, COUNT(*) AS group_rows, list_sort(list(DISTINCT label)) AS labels FROM f GROUP BY fp HAVING COUNT(DISTINCT label) > 1),
l AS (SELECT fp, label, COUNT(*) AS label_rows FROM f GROUP BY fp, label)
SELECT source_file, line_no, label, group_rows, label_rows, labels FROM f JOIN g USING (fp) JOIN l USING (fp, label)
"""


def split_leakage(listings: DataFrame, lines: DataFrame) -> DataFrame:
    """Validation and test rows whose measurements also occur among the training rows.

    ``train_matches`` counts the training rows with the same measurements, and
    ``same_label`` tells whether one of them has the same label, null being equal to null.
    Listings of rows that the flow table lacks take no part.
    """
    listed = listings.where(F.col("split").isin("train", "val", "test")).select("split", *IDENTITY).distinct()
    rows = listed.join(with_fingerprint(lines).select(*IDENTITY, TARGET, *PRINT), IDENTITY)
    train = rows.where(F.col("split") == "train").groupBy(*PRINT).agg(
        F.count(F.lit(1)).alias("train_matches"), F.collect_set(TARGET).alias("labels"), F.bool_or(F.col(TARGET).isNull()).alias("unlabelled"))
    matched = join_facts(rows.where(F.col("split") != "train"), train, PRINT, IDENTITY)
    same = F.when(F.col(TARGET).isNull(), F.col("unlabelled")).otherwise(F.array_contains("labels", F.col(TARGET)))
    return matched.select("split", *IDENTITY, TARGET, "train_matches", same.alias("same_label"))


SPLIT_LEAKAGE_SQL = f"""
WITH f AS (SELECT source_file, line_no, label, md5(concat_ws('|', {", ".join(f"coalesce(CAST({x} AS VARCHAR), 'null')" for x in _SAME.split(", "))})) AS fp
           FROM (SELECT DISTINCT ON (source_file, line_no) * FROM flow_records)),
r AS (SELECT * FROM (SELECT DISTINCT split, source_file, line_no FROM split_assignments) JOIN f USING (source_file, line_no))
SELECT h.split, h.source_file, h.line_no, h.label, COUNT(*) AS train_matches, bool_or(h.label IS NOT DISTINCT FROM t.label) AS same_label
FROM r h JOIN r t ON h.fp = t.fp AND t.split = 'train' WHERE h.split IN ('val', 'test') GROUP BY ALL
"""
