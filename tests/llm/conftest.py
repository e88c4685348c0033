import os
from pathlib import Path

import pytest

import spinlog


@pytest.fixture(scope="session", autouse=True)
def package_on_workers(spark):
    """Python workers import the library from where the tests found it."""
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(spinlog.__file__).parents[1])


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
