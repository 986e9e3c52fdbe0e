import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, block long, family string, share int, start long"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: plain and repeated texts, nulls in every column, blanks, a very long text, clashing column names."""
    rng = random.Random(4)
    base = [words(rng, 80) for _ in range(12)]
    near = base[0].rsplit(" ", 1)[0] + " changed"
    texts = [*base, base[1], near, None, "", " \n\t ", "...", "é", "x" * 5000, "\n".join(words(rng, 9) for _ in range(3000))]
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 3}", 1, 7, 7, "f", 7, 7) for i, t in enumerate(texts)]
    rows += [rows[3], (None, base[2], None, None, *[None] * 6), (None, None, None, None, *[None] * 6)]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
