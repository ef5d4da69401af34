"""Classify URLs by explicit rules, falling back to a model of the words in their host and path.

Runs of letters in a URL are segmented into words and scored by a multinomial naive Bayes model.
Rules, word counts and model weights are all applied through joins, so none has a size limit.
URLs that differ only in digits and punctuation share a ``shape`` key and are scored once.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    tanh,
    translate,
    when,
)

from demandcast.llm.execution import column, hash128, store, unpack_rows
from demandcast.llm.segmentation import segment_names
from demandcast.runtime import join_skewed, create_small_df

# Words that mark a host as an adult, gambling, drug-selling, spam or piracy site.
UNWANTED_WORDS = (
    "adult bet bets betting casino casinos escort escorts gambling hentai jackpot nude nudes pills "
    "poker porn roulette sex slots spam viagra warez xxx"
).split()
SMOOTHING = 1.0


@dataclass(frozen=True)
class NaiveBayes:
    """The prior log odds of the blocked class, and a table of the ``weight`` of each ``word``."""

    prior: float
    weights: DataFrame


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if there is no ``://``."""
    url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    unigrams: DataFrame,
    *,
    examples: DataFrame | None = None,
    unwanted_words: Collection[str] = UNWANTED_WORDS,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``score`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest match takes precedence, and ties resolve to
    ``block``. If no rule matches, the verdict is ``block`` when ``score``, the model's
    probability, exceeds 0.5.

    The model is trained on ``examples``, which has a ``url`` and a boolean ``blocked``. By default
    it is trained on all of ``pages``, labelling hosts that contain any of ``unwanted_words`` as
    blocked. ``unigrams`` holds word counts, such as those from ``segmentation.count_words``.

    A null or malformed URL has an empty host and path. A URL without letters scores 0, and long
    URLs are never truncated. Duplicate rows get the same result, and rules with a null are
    ignored. Other columns pass through two joins, so drop large ones first. Empty input produces
    empty output.
    """
    urls = _parse_urls(pages, url_column)
    labelled = None if examples is None else _parse_urls(examples, "url")
    shapes = urls.select("shape", "names")
    if labelled is not None:
        shapes = shapes.union(labelled.select("shape", "names"))
    unigrams = store(_add_unigram_counts(unigrams, unwanted_words), "unigrams")
    words = store(
        _segment_url_shapes(store(shapes.distinct(), "url-shapes"), unigrams),
        "url-words",
    )

    if labelled is None:
        is_unwanted = col("in_host") & col("word").isin(list(unwanted_words))
        labels = words.groupBy("shape").agg(F.max(is_unwanted).alias("blocked"))
    else:
        labels = labelled.groupBy("shape").agg(F.max("row.blocked").alias("blocked"))
    # Deduplicate training words per shape so that one very long URL cannot skew the totals.
    training_data = words.select("shape", "word").distinct().join(labels, "shape")
    scores = _score_urls(words, fit_naive_bayes(store(training_data, "url-examples")))

    classified = join_skewed(urls, scores, "shape", "left")
    classified = join_skewed(classified, _rules_by_host(urls, rules), "host", "left")
    matching_rules = F.filter("rules", lambda rule: startswith("path", rule.path))
    classified = classified.withColumn("rule", array_max(matching_rules)).fillna(
        {"score": 0.0}
    )
    model_verdict = when(col("score") > 0.5, "block").otherwise("allow")
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": concat("rule.host", "rule.path"),
        "verdict": coalesce("rule.verdict", model_verdict),
        "host_words": coalesce("host_words", array()),
        "score": col("score"),
    }
    return unpack_rows(classified, output_columns)


def fit_naive_bayes(words: DataFrame) -> NaiveBayes:
    """Fit the model on one row per ``shape`` and ``word``, with the shape's ``blocked`` label.

    Each class is smoothed in proportion to its size. Uniform smoothing would bias rare words
    towards the minority class, and so block harmless hosts with unusual names.
    """
    class_count_exprs = [
        expr("count_if(blocked) AS blocked"),
        expr("count_if(NOT blocked) AS allowed"),
    ]
    word_counts = store(words.groupBy("word").agg(*class_count_exprs), "word-classes")
    totals = word_counts.agg(F.sum("blocked"), F.sum("allowed")).first()
    blocked_total, allowed_total = (total or 1 for total in totals)
    smoothing_term = SMOOTHING / (blocked_total + allowed_total)
    weight = log(col("blocked") / blocked_total + smoothing_term) - log(
        col("allowed") / allowed_total + smoothing_term
    )
    shape_counts = (
        words.select("shape", "blocked").distinct().agg(*class_count_exprs).first()
    )
    prior = math.log((shape_counts.blocked + 1) / (shape_counts.allowed + 1))
    return NaiveBayes(prior, word_counts.select("word", weight.alias("weight")))


def _parse_urls(df: DataFrame, url_column: str) -> DataFrame:
    host, path = split_url(column(url_column).cast("string"))
    parsed = df.select(struct("*").alias("row"), host.alias("host"), path.alias("path"))
    letter_pattern = lit(r"(\p{L}+)")
    letter_runs = array(
        [regexp_extract_all(part, letter_pattern) for part in ("host", lower("path"))]
    )
    shape = hash128("names", size(col("names")[0]))
    return parsed.withColumn("names", letter_runs).withColumn("shape", shape)


def _add_unigram_counts(unigrams: DataFrame, words: Collection[str]) -> DataFrame:
    """Increment the count of each of ``words``, in case they are missing from the corpus."""
    pseudocounts = create_small_df(
        unigrams.sparkSession, [(word, 1) for word in words], "word string, n long"
    )
    combined = unigrams.select("word", "count").union(pseudocounts)
    return (
        combined.groupBy("word").agg(F.sum("count").alias("count")).filter("count > 0")
    )


def _segment_url_shapes(shapes: DataFrame, unigrams: DataFrame) -> DataFrame:
    parts = shapes.select("shape", posexplode("names").alias("part", "names"))
    in_host = (col("part") == 0).alias("in_host")
    letter_runs = parts.select(
        "shape", in_host, posexplode("names").alias("position", "name")
    )
    segmented = letter_runs.join(segment_names(letter_runs, unigrams), "name")
    return segmented.select(
        "shape", "in_host", "position", posexplode("words").alias("at", "word")
    )


def _score_urls(words: DataFrame, model: NaiveBayes) -> DataFrame:
    log_odds = model.prior + coalesce(F.sum("weight"), lit(0.0))
    host_words = collect_list(when(col("in_host"), struct("position", "at", "word")))
    return (
        words.join(model.weights, "word", "left")
        .groupBy("shape")
        .agg(
            ((1 + tanh(log_odds / 2)) / 2).alias("score"),
            sort_array(host_words)["word"].alias("host_words"),
        )
    )


def _rules_by_host(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rules for each host and its parent domains, as structs that sort by precedence."""
    rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .select(
            col("host").alias("domain"),
            struct(length(concat("host", "path")), "verdict", "host", "path").alias(
                "rule"
            ),
        )
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = [
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    domains = (
        urls.select("host").distinct().withColumn("domain", explode(array(suffixes)))
    )
    return (
        domains.join(rules, "domain")
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )
