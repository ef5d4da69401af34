"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All but the
last preserve the document columns. Each stage's output is materialized as Parquet in shared
storage and read back to avoid recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from demandcast.llm import queries
from demandcast.llm.execution import store, unpack_rows
from demandcast.llm.mixing import mix_sources
from demandcast.llm.simhash import drop_near_duplicates
from demandcast.llm.substrings import remove_repeated_passages
from demandcast.llm.toxicity import drop_toxic


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on corpus labels. Null text scores as empty."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per group. Texts with no words form one group."""
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and update ``n_chars`` for changed texts.

    Documents that lose all their words are dropped. Those with no words, or no duplicate passages,
    pass through unchanged.
    """
    row_struct = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", row_struct), queries.WINDOW_WORDS
    )
    is_unchanged = col("n_removed") == 0
    updates = {"text": col("text")}
    if length_type := dict(docs.dtypes).get("n_chars"):
        length = F.length("text").cast(length_type)
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(length)
    return unpack_rows(
        deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words"))), updates
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, has its target share of words."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token IDs into training sequence segments. Null text is treated as empty."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the corpus directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
