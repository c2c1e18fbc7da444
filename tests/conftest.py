import os

import duckdb
import pandas as pd
import pytest

from flowlens.session import build_session

TABLES = ["flow_records", "monitor_events", "prediction_log", "run_metrics", "split_assignments"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str]) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    got = got.sort_values(keys).reset_index(drop=True)
    expected = expected.sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, expected, check_dtype=False, check_exact=False, rtol=1e-9)
