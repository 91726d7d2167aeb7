import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """Reads a file of the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")

    def read(name):
        with open(os.path.join(folder, name), "rb") as file:
            return file.read()
    return read


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up documents: odd rows, repeated rows, and extra columns with clashing names."""
    def make(rows, kind="doc_id long, text string"):
        df = spark.createDataFrame(rows, kind)
        names = df.columns
        return df.selectExpr(*names, "1 AS TEXT", "2 AS score", "'x' AS keys").repartition(3)
    return make
