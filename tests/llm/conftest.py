import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="session")
def odd_documents(spark, odd):
    """Documents with NULLs in every column."""
    return spark.read.parquet(f"{odd}/documents.parquet")


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Made-up texts: missing, empty, repeated, very long, and a column whose name clashes with a result's."""
    long = "one two three four five six seven eight nine ten eleven " * 3000
    texts = [None, "", "   ", "a", "copy of a text with some words in it", "copy of a text with some words in it", long, long + "end", "é ß\x00 x"]
    rows = [(i, t, "en" if i % 2 else None, None, "x") for i, t in enumerate(texts)] + [(None, "no id", None, "s", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, keys string")
