"""Each stage of the corpus pipeline on rows without ids, with one id for two texts, and repeated. Made-up texts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from sheetlake.llm import near_duplicates as N
from sheetlake.llm.language import learn_languages
from sheetlake.llm.neighbours import nearest
from tests.llm.conftest import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    return [words(rng, 60) for _ in range(8)]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 1) for i, t, s in rows], SCHEMA)


def _left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_near_duplicates_tell_texts_of_one_id_apart(spark, texts):
    near = texts[0].rsplit(" ", 1)[0] + " changed"
    rows = [(1, texts[0], "a"), (2, texts[1], "a"), (2, texts[2], "a"), (3, near, "a"), (4, texts[3], "a"), (4, texts[3], "a"), (None, texts[1], "a"), (None, texts[4], "a"), (5, None, "a")]
    kept = P.drop_near_duplicates(spark, _docs(spark, rows), "")
    assert _left(kept) == sorted([(1, texts[0]), (2, texts[1]), (2, texts[2]), (4, texts[3]), (None, texts[4]), (5, None)], key=str)
    assert kept.columns == _docs(spark, rows).columns


def test_leaks_go_whatever_their_id(spark, texts, tmp_path):
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"file://{tmp_path}/benchmark.parquet")
    leak = f"{texts[0]} {texts[5]} {texts[1]}"
    rows = [(None, leak, "a"), (7, leak, "a"), (7, texts[2], "a"), (8, texts[3], "a"), (None, None, "a"), (8, texts[3], "a")]
    left = P.drop_leaked_documents(spark, _docs(spark, rows), f"file://{tmp_path}")
    assert _left(left) == sorted([(7, texts[2]), (8, texts[3]), (8, texts[3]), (None, None)], key=str)


def test_repeated_draws_stand_apart_in_the_token_files(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, words(rng, 50), "large") for i in range(400)] + [(1000 + i, words(rng, 50), "small") for i in range(20)] + [(None, "no id", None)]
    drawn = P.draw_sources(spark, _docs(spark, rows), "")
    assert drawn.columns == _docs(spark, rows).columns
    drawn.write.parquet(f"file://{tmp_path}/drawn")
    found = P.write_token_files(spark, spark.read.parquet(f"file://{tmp_path}/drawn"), "")
    ids = [r.doc_id for r in found.orderBy("start").collect()]
    assert len(ids) == drawn.count() and set(ids) == {r[0] for r in rows}
    small = [at for at, i in enumerate(ids) if i is not None and i >= 1000]
    assert len(small) > 20
    assert not any(a == b for a, b in zip(ids, ids[1:]))
    halves = sum(at < len(ids) / 2 for at in small) / len(small)
    assert 0.3 < halves < 0.7


def test_a_large_family_gives_few_links_per_member():
    rng = np.random.default_rng(2)
    base = np.sort(rng.integers(0, 2**63, 300).astype(np.uint64))
    sets = []
    for _ in range(1000):
        copy = base.copy()
        copy[rng.integers(0, 300, 6)] = rng.integers(0, 2**63, 6).astype(np.uint64)
        sets.append(np.unique(copy).tobytes())
    import pyarrow as pa

    share = pa.table({"node": list(range(1000)), "part": list(range(1000)), "shingles": sets})
    asking = pa.table({"asker": list(range(64)), "asker_part": list(range(64)), "asked": sets[:64]})
    links = N._confirm(80)(asking, share).to_pydict()
    assert sum(a != b for a, b in zip(links["a"], links["b"])) == 999
    assert len(links["a"]) == 1999
    assert sum(links["n"]) == 64 * 999
    reached, grown = {0}, True
    while grown:
        near = {x for a, b in zip(links["a"], links["b"]) if a in reached or b in reached for x in (a, b)}
        grown, reached = not near <= reached, reached | near
    assert reached == set(range(1000))


def test_a_language_that_is_null_in_a_repeated_row(spark, texts):
    rows = [(i, texts[i % 8], lang, "a", 1) for i in range(1, 12) for lang in ("en", None)] + [(20 + i, texts[i], "de", "a", 1) for i in range(8)]
    assert learn_languages(spark.createDataFrame(rows, SCHEMA)).languages == ["de", "en"]


def test_vectors_too_long_to_square(spark):
    vectors = spark.createDataFrame([(i, [1e200 * i, 1.0]) for i in range(1, 9)], "vec_id long, embedding array<double>")
    best = nearest(vectors, vectors.where("vec_id = 1"), k=2).orderBy("rank").collect()
    assert [r.vec_id for r in best] == [2, 3] or {r.score for r in best} == {float("inf")}
