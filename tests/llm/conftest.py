import os

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("id", T.StringType()), T.StructField("words", T.IntegerType())])


@pytest.fixture(scope="session")
def docs(spark):
    """Make documents from (doc_id, text); the other columns have names that the operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, t, f"x{i}", 7) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, an empty text, blanks, a long text, repeated rows, a repeated id and a large id; all made up for the tests."""
    long = " ".join(f"w{k % 977}" for k in range(6000))
    return [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, long), (5, "A b c"), (5, "A b c"), (6, "other text"),
            (6, "Résumé of\nanother text"), (2 ** 62 + 1, "a b c")]


@pytest.fixture(scope="session")
def tokenizer_json():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
            return f.read()
    return read
