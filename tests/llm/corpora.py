"""Small edge-case corpora for tests. All texts, labels and URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "utf8",
            "lang": "utf8",
            "source": "utf8",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "toxic": "int32"}),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
}
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("grubnax", "grubnik", "snarvel", "zorblat")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key node root doc tie marks cut size rank position serial count order group page part "
    "ids vector content shape names weight _range a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    syllables = "an be ci do el fü ga ho ir ja ké lo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def generate_toxic_text(seed: int, num_words: int) -> str:
    """Generate random text with two toxic words inserted at random positions."""
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        words.insert(rng.randint(0, len(words)), toxic_word)
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    passage = generate_text(1000, 130)
    long_text = generate_text(1001, 9000)
    texts = [
        (doc_id, generate_text(doc_id, 5 + 7 * doc_id)) for doc_id in range(10, 50)
    ]
    texts += [(doc_id, generate_toxic_text(doc_id, 80)) for doc_id in range(50, 90)]
    texts += [(doc_id, texts[20][1]) for doc_id in range(100, 130)]
    texts += [
        (0, None),
        (1, ""),
        (2, " \t\n\x0b\x0c\r "),
        (3, "one"),
        (4, "Two  WORDS"),
        (5, "Über all ÉTÉ 日本語 \x1f \x85 😀 é it's <|endoftext|>"),
        (-6, f"{generate_text(1002, 30)} {passage}\n\n{generate_text(1003, 3)}"),
        (
            200,
            f"  {generate_text(1004, 7)}\t{passage.replace(' ', chr(10), 9)}  {generate_text(1005, 50)} ",
        ),
        (201, f"{passage} {passage}"),
        (202, " ".join(passage.split()[80:99])),
        (203, " ".join(passage.split()[40:60])),
        (204, "ha " * 300),
        (205, "tick tock " * 11),
        (206, long_text),
        (207, long_text.replace(" an ", " AN ", 3) + " more"),
        (300, generate_text(1006, 60)),
        (300, generate_text(1006, 60)),
        (301, generate_text(1007, 60)),
        (301, generate_text(1008, 60)),
        (None, f"{generate_text(1009, 25)} {passage}"),
        (None, None),
        (2**62, generate_text(1010, 40)),
    ]
    sources = ("web", "web", "books", None, "Web", "web", "Ünï", "")
    return [
        (
            doc_id,
            text,
            None if i % 9 == 0 else "xx",
            sources[i % 8],
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(texts)
    ]


def make_edge_case_embeddings() -> list[tuple]:
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(size=(120, 16))
    near_duplicates = base_vectors[7] + 0.01 * rng.normal(size=(60, 16))
    vectors = [
        *base_vectors.tolist(),
        *near_duplicates.tolist(),
        *[base_vectors[20].tolist()] * 45,
    ]
    rows = [(vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [None] * 16,
        [float("nan")] * 16,
        [1.0, float("-inf")],
        [0.0] * 16,
        [0.0] * 16,
    ]
    rows += [(400 + 20 * i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    return [
        *rows,
        (-20, vectors[7], None),
        (601, vectors[7], None),
        (602, [1e-30] * 16, 0),
    ]


def make_edge_case_pages() -> list[tuple]:
    urls = [
        None,
        "",
        "example.org/es/no-scheme",
        "https://EXAMPLE.org/es/1?x=/y#z",
        "https://www.example.org/en/12",
        "https://www.example.org/en/2",
        "https://www.example.org/ES/",
        "https://notexample.org/es/",
        "https://example.org",
        "https://example.org?a=/es/",
        "https://example.org:8080/es/",
        "http://shop.example.com/de/\nline",
        "http://casino.example.com/fr/",
        "http://bestcasinodeals.example.net/en/1",
        "http://bestcasinodeals.example.net/en/1",
        "http://gardendeals.example.net/a?next=http://casino.example.com/de/",
        "http://essexgarden.example.net/",
        "ftp://ÜBER.example.net/Ä",
        "http://192.0.2.7/12",
        "://",
        "http://" + "garden" * 500 + ".example.net/" + "a/" * 2000,
    ]
    html = "<p>The best garden deals in Essex, for example, on the net.</p>"
    return [
        (i or None, url, None if i % 5 == 0 else html) for i, url in enumerate(urls)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    labels = [(doc_id, int(doc_id >= 50)) for doc_id in range(10, 90)]
    return {
        "documents": make_edge_case_documents(),
        "labels": [*labels, (0, 1), (1, 0), (12, None), (None, 1), (51, 1), (999, 1)],
        "embeddings": make_edge_case_embeddings(),
        "pages": make_edge_case_pages(),
    }


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write a Parquet corpus to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_rows(corpus: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{corpus}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (default: all) as a multiset of rows for unordered comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def are_conflicting_columns_preserved(df: DataFrame) -> bool:
    return all(
        row[name] == name for row in df.collect() for name in CONFLICTING_COLUMNS
    )
