"""Shared fragments of the jobs' reference SQL (DuckDB dialect) over the raw tables."""

from __future__ import annotations

from flowlens.schema import FEATURES, TAXONOMY, final_label_of

LINES = "(SELECT DISTINCT ON (source_file, line_no) * FROM flow_records)"


def case_of(mapping: dict, column: str = "label") -> str:
    return "CASE " + " ".join(f"WHEN {column} = '{k}' THEN '{v}'" for k, v in mapping.items()) + " END"


GROUP_SQL = case_of(TAXONOMY)
FINAL_SQL = case_of({k: final_label_of(v) for k, v in TAXONOMY.items()})


def holdout_counts(counts: str, fraction: float, name: str) -> str:
    """CTEs turning (class, n) counts into kept rows per class by the largest-remainder rule."""
    return f"""
{name}_t AS (SELECT SUM(n) AS total, CAST(ceil({fraction!r} * SUM(n)) AS BIGINT) AS n_out FROM {counts}),
{name}_b AS (SELECT class, n, (n * (total - n_out)) // total AS base, (n * (total - n_out)) % total AS rem,
                    total - n_out AS keep_total FROM {counts}, {name}_t),
{name}_r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rem DESC, class) AS rk,
                    keep_total - SUM(base) OVER () AS spare FROM {name}_b),
{name} AS (SELECT class, n, base + CASE WHEN rk <= spare THEN 1 ELSE 0 END AS kept FROM {name}_r)"""


FINAL_COUNTS = f"c AS (SELECT {FINAL_SQL} AS class, COUNT(*) AS n FROM {LINES} WHERE {FINAL_SQL} IS NOT NULL GROUP BY 1)"



def finite(c: str) -> str:
    return f"CASE WHEN isfinite(\"{c}\") THEN \"{c}\" END"


TRAIN_ROWS = (
    "(SELECT f.* FROM (SELECT DISTINCT split, source_file, line_no FROM split_assignments WHERE split = 'train') s "
    f"JOIN {LINES} f ON s.source_file = f.source_file AND s.line_no = f.line_no)"
)

VALID_EVENTS = "(SELECT DISTINCT ON (seq) * FROM monitor_events WHERE len(features) = 39)"
BASELINE = "(SELECT " + ", ".join(f"AVG({finite(c)}) AS b{i + 1}" for i, c in enumerate(FEATURES)) + f" FROM {LINES})"


def element(i: int) -> str:
    return f"CASE WHEN isfinite(features[{i}]) THEN features[{i}] END"
