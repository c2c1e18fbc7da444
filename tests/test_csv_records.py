"""CSV files read in small pieces against Python's csv module, on made-up records with odd text."""

import csv
import random

import pytest
from flowlens.sources import csv_records, shards


def _rows(n, seed):
    draw = random.Random(seed)
    odd = ["plain", 'say "hi"', "a,b", "two\nlines", "\r\nx\n\n", '"', ",", '"\n"', " pad ", "é\n,\""]
    return [[f"{draw.random()}", draw.choice(odd) if k % 7 == 0 or n < 50 else "plain", str(k)] for k in range(n)]


@pytest.fixture
def small_pieces(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_do_not_depend_on_pieces(spark, tmp_path, small_pieces, end):
    files = {"a.csv": _rows(400, 1), "b.csv": _rows(30, 2), "c d%.csv": _rows(200, 3), "empty.csv": []}
    files["b.csv"][3][1] = "long " + "line\n" * 600  # spans several pieces
    for name, rows in files.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as fh:
            csv.writer(fh, lineterminator=end).writerows([["x", "text", "k"] if name != "b.csv" else ["x", "text", "other"], *rows])
    lines = csv_records.csv_lines(spark, str(tmp_path))
    assert lines.select("source_file", "block").distinct().count() > 20
    got, missing = csv_records.columns_by_name(csv_records.csv_records(lines), ["text", "k", "none"])
    want = {(name, i, r[1], None if name == "b.csv" else r[2], None) for name, rows in files.items() for i, r in enumerate(rows, 1)}
    assert missing == ["none"] and sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_folder_without_files_or_with_missing_columns_fails(spark, tmp_path):
    with pytest.raises(shards.SchemaError):
        shards.read_csv_shards(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("rate,label\n1,XSS\n")
    with pytest.raises(shards.SchemaError, match="header_length"):
        shards.read_csv_shards(spark, str(tmp_path))
