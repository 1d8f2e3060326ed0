import random

import pytest

SCHEMA = "doc_id long, text string, source string, id string, fp long, size string, key string"


def prose(seed: int, words: int) -> str:
    """Made-up words with a skewed distribution."""
    draw = random.Random(seed)
    return " ".join(f"w{int(draw.paretovariate(0.7)) % 900}" for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: nulls, empty and long ones, repeated ids and rows, runs of white space, other scripts."""
    texts = [None, "", " \n\t ", "One two", "ONE two", "é漢字 😀 a\x00b ▁x  y\r\n\nz", "a b c a b c a b c\na b c\na b c", "x" * 5000]
    texts += [prose(i, 40 + 30 * i) for i in range(12)] + [prose(3, 130) + " extra", prose(99, 20_000)]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    rows += [rows[4], rows[9], (None, "no id here", "s1"), (None, None, None), (7, "another text with id seven", "s0")]
    return [(*r, "id", 5, "size", "key") for r in rows]  # further columns whose names the operators use themselves


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
