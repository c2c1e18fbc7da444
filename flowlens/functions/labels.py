"""Label expressions: binary collapse, taxonomy lookup and rare-class merge."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.schema import ATTACK, BENIGN, RARE, RARE_GROUPS, TAXONOMY


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def binary_label(label: Column) -> Column:
    """BENIGN when the label is exactly 'BENIGN', otherwise ATTACK (null included)."""
    return F.when(label == F.lit(BENIGN), F.lit(BENIGN)).otherwise(F.lit(ATTACK))


def grouped_label(label: Column) -> Column:
    """Attack family of a raw label; null for a null or unlisted label."""
    return F.try_element_at(_map_literal(TAXONOMY), label)


def merge_rare(group: Column) -> Column:
    """'Rare' for the fixed small families, every other value unchanged."""
    return F.when(group.isin(*RARE_GROUPS), F.lit(RARE)).otherwise(group)


def final_label(label: Column) -> Column:
    """Final seven-class label of a raw label; null for a null or unlisted label."""
    return merge_rare(grouped_label(label))


def known_label(label: Column) -> Column:
    """True when the raw label is one of the taxonomy's names."""
    return label.isin(*TAXONOMY)
