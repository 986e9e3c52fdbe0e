"""The filter audit and the two exact searches agree with their SQL statements and keep odd rows to their word."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetlake.llm import filter_audit, impact_search, ranked_search
from sheetlake.llm.hashing import word_hashes
from sheetlake.llm.term_rows import AS_WRITTEN, rehoused_words, term_rows

JOBS = {
    "filter_audit": (filter_audit.filter_interactions, filter_audit.SQL),
    "ranked_search": (ranked_search.benchmark_documents, ranked_search.SQL),
    "impact_search": (impact_search.embedding_matches, impact_search.SQL),
}


def stated(path, **tables):
    """Rows of an SQL statement over tables given as Parquet paths or Arrow tables."""
    con = duckdb.connect()
    for name, table in tables.items():
        if isinstance(table, str):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table}')")
        else:
            con.register(name, table)
    return Counter(con.execute(path.read_text()).fetchall())


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_statement(spark, data_root, folder, name):
    job, statement = JOBS[name]
    tables = {t: f"{data_root}/{folder}/{t}.parquet" for t in ("documents", "embeddings", "labels", "benchmark")}
    assert rows(job(spark, f"{data_root}/{folder}")) == stated(statement, **tables)


def test_words_that_share_a_hash_get_columns_of_their_own(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "a b a"), (2, None), (3, "c\td")], "doc_id int, text string")
    plain = {r.doc_id: r for r in term_rows(texts).collect()}
    assert [(plain[i].n_terms, sorted(plain[i].counts)) for i in (1, 2, 3)] == [(3, [1, 2]), (0, []), (2, [1, 1])]
    assert rehoused_words(texts.select("text")) == {}
    number = int(word_hashes([b"a"], AS_WRITTEN)[0].view(np.int64)[0])
    moved = {r.doc_id: r for r in term_rows(texts, rehoused={b"a": -1}).collect()}
    assert number in plain[1].terms and set(plain[1].terms) ^ set(moved[1].terms) == {number, -1}
    assert sorted(moved[1].counts) == [1, 2] and moved[3] == plain[3]


def test_audit_of_odd_rows(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic"))
    ids = odd_docs.where("doc_id is not null")
    found = filter_audit.audit_filters(ids, labels)
    assert rows(found) == stated(filter_audit.SQL, documents=ids.toArrow(), labels=labels.distinct().toArrow())
    with_null = filter_audit.audit_filters(odd_docs, labels).where("filter_order = 'EABCD' and step = 1")
    kept = {r.part: (r.kept, r.removed) for r in with_null.collect()}
    # Copies of rows without an id are nobody's copies: both stay in the part of null sources.
    assert kept[""] == (2, 0)
    assert filter_audit.audit_filters(no_docs, labels).count() == 0


def test_ranking_of_odd_rows(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.where("doc_id < 12").collect()}
    items = spark.createDataFrame(
        [(1, texts[1]), (1, texts[1]), (2, None), (3, "..."), (4, "É é no such term"), (5, texts[5] + " " + texts[6])],
        "item_id long, text string",
    )
    found = ranked_search.rank_documents(odd_docs, items, k=5)
    best = {(r.item_id, r["rank"]): r.doc_id for r in found.collect()}
    assert (best[1, 1], best[1, 2], best[4, 1], {best[5, 1], best[5, 2]}) == (1, 12, 18, {5, 6})
    assert not {2, 3} & {item for item, _ in best}
    assert ranked_search.rank_documents(no_docs, items).count() == 0
    assert ranked_search.rank_documents(odd_docs, items.limit(0)).count() == 0


def test_pair_bounds_skip_lists_and_lose_nothing():
    rng = np.random.default_rng(3)
    docs, terms = np.divmod(np.flatnonzero(rng.random(3000 * 40) < np.tile(np.linspace(0.005, 0.9, 40), 3000)), 40)
    impacts = rng.integers(1, 50, len(docs)) * (60 - terms)
    index = ranked_search.PairIndex(terms, docs, impacts, 40, 3000)
    dense = np.zeros((3000, 40), np.int64)
    dense[docs, terms] = impacts
    for _ in range(30):
        asked = rng.choice(40, 12, replace=False)
        for pair in index.paired(asked):
            index.add_pair(pair)
            both = dense[(dense[:, pair[0]] > 0) & (dense[:, pair[1]] > 0)][:, pair].sum(1)
            assert index.pairs[pair][1] == both.max(initial=0) and index.bound(pair) <= index.most[list(pair)].sum()
        found, scores = index.search(asked, 10)
        want = dense[:, asked].sum(1)
        best = np.lexsort((np.arange(3000), -want))[:10]
        assert found.tolist() == best.tolist() and scores.tolist() == want[best].tolist()


@pytest.mark.parametrize("spread", (1, 40, 2**40))
def test_impact_order_stops_early_and_loses_nothing(spread):
    rng = np.random.default_rng(5)
    groups = rng.normal(0, 100, (20, 16))
    vectors = np.floor((groups[rng.integers(0, 20, 4000)] + rng.normal(0, 30, (4000, 16))) * spread).astype(np.int64)
    vectors[100:400] = vectors[7]
    ids = rng.permutation(4000)
    index = impact_search.ImpactIndex(ids, vectors)
    for at in range(0, 4000, 100):
        found, scores = index.search(ids[at], vectors[at], 10)
        exact = vectors.astype(object) @ vectors[at].astype(object)
        want = sorted((-min(max(int(s), -2**63 + 1), 2**63 - 1), int(i)) for s, i in zip(exact, ids) if i != ids[at])[:10]
        assert [(-int(s), int(i)) for s, i in zip(scores, found)] == want


def test_matches_of_odd_vectors(spark):
    fine = [(i, [float(i % 7), 1.0, -2.0]) for i in range(100, 130)]
    odd = [(1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf")]), (5, []), (6, [1e200, -1e300, 1.0]), fine[3], (None, [1.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in fine + odd], "vec_id long, embedding array<double>, score int")
    found = impact_search.best_matches(vectors, vectors.where("vec_id % 2 = 0"), k=40).collect()
    assert {r.query_id for r in found} == {6, *range(100, 130, 2)}
    taking_part = {5, 6, *range(100, 130)}
    for query in {r.query_id for r in found}:
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert {r.vec_id for r in mine} == taking_part - {query}
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
    assert impact_search.best_matches(vectors.limit(0), vectors).count() == 0
