import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, keys int"


@pytest.fixture
def words():
    """Made-up words, the same in every run."""
    draw = random.Random(3)
    return lambda n: [draw.choice("abcdefghij") + str(draw.randrange(5000)) for _ in range(n)]


@pytest.fixture
def documents(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names an operator might use itself."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "s", 0, "x", 1) for i, t in rows], SCHEMA)
