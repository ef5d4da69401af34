"""Tests for URL rule matching, word segmentation and the naive Bayes fallback classifier."""

import math
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col

from demandcast.llm import queries
from demandcast.llm.segmentation import find_best_segmentation, count_words
from demandcast.llm.url_filter import classify_urls
from demandcast.runtime import create_small_df
from tests.llm.corpora import (
    to_multiset,
    are_conflicting_columns_preserved,
    read_rows,
    with_conflicting_columns,
)

RULE_SCHEMA = "verdict string, host string, path string"


def match_url_rule(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_url_verdicts_match_rules(spark, corpus):
    rows = queries.url_verdicts(spark, corpus).collect()
    pages = read_rows(corpus, "pages", "page_id", "url")
    actual = Counter((*row[:4], row.rule and row.verdict) for row in rows)
    assert actual == Counter((page_id, *match_url_rule(url)) for page_id, url in pages)
    for row in rows:
        if row.rule is None:
            blocklist_match = re.search("adult|bets|casino|pills|spam", row.host)
            assert row.verdict == ("block" if blocklist_match else "allow"), row.host


def test_classifier_generalizes_to_unseen_hosts(spark):
    # All URLs are synthetic.
    text_df = create_small_df(
        spark, [("lucky spin bonus city library news, news 4 test",)], "text string"
    )
    unigrams = count_words(text_df, col("text"))
    assert dict(unigrams.collect())["news"] == 2
    labels = {
        "luckyspin": True,
        "spinbonus": True,
        "citynews": False,
        "librarynews": False,
    }
    examples = [(f"http://{name}.test/", blocked) for name, blocked in labels.items()]
    host_paths = ("BonusLucky.test/", "citylibrary.test/", "city.test/luckyspinbonus")
    urls = [f"http://{host_path}" for host_path in host_paths]
    classified_df = classify_urls(
        with_conflicting_columns(create_small_df(spark, zip(urls), "url string")),
        create_small_df(spark, [("allow", None, "/")], RULE_SCHEMA),
        unigrams,
        examples=create_small_df(spark, examples, "url string, blocked boolean"),
    )
    assert to_multiset(classified_df, array_join("host_words", " "), "verdict") == {
        ("bonus lucky test", "block"): 1,
        ("city library test", "allow"): 1,
        ("city test", "block"): 1,
    }
    assert are_conflicting_columns_preserved(classified_df)


@given(st.text("abc", min_size=1, max_size=8))
def test_viterbi_finds_maximum_likelihood_segmentation(text):
    counts = {"a": 50, "ab": 30, "bc": 40, "cab": 5, "abca": 1}

    def log_likelihood(words: list[str]) -> float:
        return sum(
            math.log(counts.get(word, 10.0 ** -len(word)) / 1000) for word in words
        )

    size = len(text)
    splits = (
        (0, *offsets, size)
        for n in range(size)
        for offsets in combinations(range(1, size), n)
    )
    best_score = max(
        log_likelihood([text[start:end] for start, end in pairwise(split)])
        for split in splits
    )
    words = find_best_segmentation(text, counts, 1000)
    assert "".join(words) == text and log_likelihood(words) == pytest.approx(best_score)
