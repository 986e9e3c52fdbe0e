"""Every operator gives each odd row its stated result, and an empty table an empty one."""

import os

import pytest
from pyspark.sql import functions as F

from sheetlake.llm.benchmark_leaks import find_leaks
from sheetlake.llm.credentials import find_secrets
from sheetlake.llm.language import identify_languages, learn_languages
from sheetlake.llm.line_quality import learn_quality, quality_scores
from sheetlake.llm.mixing import mix_sources
from sheetlake.llm.near_duplicates import near_duplicates
from sheetlake.llm.repeated_lines import drop_repeated_lines
from sheetlake.llm.token_files import read_tokens, write_tokens
from sheetlake.llm.url_rules import filter_urls


def _tokens(docs, tmp_path_factory):
    path = f"file://{tmp_path_factory.mktemp('tokens')}/files"
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(docs.sparkSession, path)


def _labels(docs):
    return docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))


OPERATORS = {
    "near_duplicates": lambda docs, _: near_duplicates(docs),
    "secrets": lambda docs, _: find_secrets(docs),
    "repeated_lines": lambda docs, _: drop_repeated_lines(docs),
    "tokens": _tokens,
    "quality": lambda docs, _: quality_scores(docs, learn_quality(docs, _labels(docs))),
    "languages": lambda docs, _: identify_languages(docs, None),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(name, odd_docs, no_docs, tmp_path_factory):
    assert OPERATORS[name](odd_docs, tmp_path_factory).count() == odd_docs.count()
    assert OPERATORS[name](no_docs, tmp_path_factory).count() == 0


def test_language_of_odd_rows(odd_docs, no_docs):
    assert learn_languages(no_docs) is None
    found = {r.doc_id: r.lang_pred for r in identify_languages(odd_docs, learn_languages(odd_docs)).collect()}
    assert [found[i] for i in (14, 15, 16, 17)] == ["und"] * 4
    assert found[18] in ("de", "en")


def test_near_duplicates_of_odd_rows(odd_docs):
    found = {r.doc_id: r for r in near_duplicates(odd_docs).where("doc_id is not null").collect()}
    assert (found[12].component_id, found[12].kept) == (1, False)
    assert (found[13].component_id, found[13].kept) == (0, False)
    assert all(found[i].n_shingles == 0 and found[i].kept for i in (14, 15, 16))


def test_mixing_draws_every_row(odd_docs, no_docs):
    firsts = mix_sources(odd_docs).where("epoch = 1")
    assert firsts.count() == odd_docs.count()
    assert firsts.select("doc.*").columns == odd_docs.columns
    assert mix_sources(no_docs).count() == 0


def test_leaks_in_odd_rows(spark, odd_docs, no_docs):
    item = odd_docs.where("doc_id = 5").first().text
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, item)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(odd_docs, items).collect()) == [(5, 1), (5, 4)]
    assert find_leaks(no_docs, items).count() == find_leaks(odd_docs, items.limit(0)).count() == 0


def test_urls_of_odd_rows(spark):
    urls = [(1, None), (2, ""), (3, "no scheme/x"), (4, "HTTP://A.NET"), (5, "x://b.example.net/en/?q"), (5, "x://b.example.net/en/?q"), (None, "x://h.org/fr/#a")]
    pages = spark.createDataFrame([(i, u, 1) for i, u in urls], "page_id long, url string, tokens int")
    none = spark.createDataFrame([], "url string, bad boolean")
    found = sorted(filter_urls(pages, none).collect(), key=str)
    assert len(found) == len(urls)
    rules = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in found}
    assert rules == {
        (1, "", "", None, "allow"),
        (2, "", "", None, "allow"),
        (3, "", "", None, "allow"),
        (4, "a.net", "", None, "allow"),
        (5, "b.example.net", "/en/", "example.net/en/", "allow"),
        (None, "h.org", "/fr/", "org/fr/", "allow"),
    }
    assert filter_urls(pages.limit(0), none).count() == 0
