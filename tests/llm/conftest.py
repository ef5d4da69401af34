"""Shared corpus and tokenizer fixtures."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from demandcast.llm import queries
from demandcast.llm.tokenizing import Vocabulary
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd corpus"), **corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_source", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Corpus path, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_table(spark, odd_corpus):
    """A loader for edge-case tables that adds columns colliding with operators' internal names."""
    return lambda name: corpora.with_conflicting_columns(
        queries.read_table(spark, odd_corpus, name)
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(queries.TOKENIZER_FILE, queries.END_ID)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """A function that computes a document's reference token IDs directly with the tokenizer."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
