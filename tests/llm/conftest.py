import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made up for the tests: NULLs, empty and blank texts, repeated rows and ids, marks and emoji.
ODD_TEXTS = [
    (1, "The cat sat on the mat."),
    (2, "The  cat sat\non the mat."),
    (3, "The cat sat on the mat."),
    (3, "The cat sat on the mat."),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (7, "*** 123 ---"),
    (8, "naïve café 漢字 👩‍👩‍👧 <|endoftext|> it's we'll  x y z\x85\x1c!"),
    (None, "No id at all."),
    (9, "word " * 30_000),
    (10, "x" * 20_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    rows = [(i, t, "en", None if i == 5 else "web", None) for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def folder(data_root: str) -> str:
    return f"{data_root}/sf0.001"
