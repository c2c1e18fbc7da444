"""Small DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (an ungrouped aggregate) to every row.

    The one-row side has a proven size of one row and is broadcast, so this is
    a projection on the big side, not a shuffle.
    """
    return df.withColumn("_one", F.lit(0)).join(F.broadcast(one_row.withColumn("_one", F.lit(0))), "_one").drop("_one")


def join_facts(df: DataFrame, facts: DataFrame, keys: list[str], spread_by: list[str], shares: int = 64) -> DataFrame:
    """Inner join of rows with one row of facts per key, for keys that any share of the rows may have.

    Each key's rows are dealt over up to ``shares`` tasks by a hash of ``spread_by``, and
    the facts go only where rows of their key are.  Keys must not be null.
    """
    dealt = df.withColumn("_share", F.pmod(F.xxhash64(*spread_by), F.lit(shares)))
    return dealt.join(dealt.select(*keys, "_share").distinct().join(facts, keys), [*keys, "_share"]).drop("_share")
