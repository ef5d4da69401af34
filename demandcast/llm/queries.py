"""Queries that run each operator on a full corpus table with its production settings.

Results contain digests instead of texts and token ids, so runs are cheap to compare.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    transform,
    trim,
    unhex,
    when,
)

from demandcast.llm.embedding_dedup import find_embedding_components
from demandcast.llm.mixing import plan_mix
from demandcast.llm.packing import pack_in_hilbert_order
from demandcast.llm.segmentation import count_words
from demandcast.llm.sharding import assign_shards
from demandcast.llm.simhash import find_simhash_components
from demandcast.llm.substrings import remove_repeated_passages
from demandcast.llm.token_files import read_token_files, write_token_files
from demandcast.llm.tokenizing import Vocabulary
from demandcast.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from demandcast.llm.url_filter import classify_urls
from demandcast.llm.vector_search import build_index, top_k
from demandcast.llm.window_classifier import WindowClassifier
from demandcast.runtime import new_scratch_dir, create_small_df

WINDOW_WORDS = 20
NEIGHBOURS, QUERY_EVERY, VECTOR_SCALE = 20, 20, 64
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
MIN_COSINE = 0.98
FOLDS = 5
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
SEQUENCE_LENGTH = 2048
SHARDS, ROW_OVERHEAD_BYTES = 40, 16
SOURCE_WEIGHTS = (5, 2, 1)
# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the corpus directory ``source``."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def definition(name: str) -> str:
    """Load the brute-force DuckDB reference SQL for the query ``name``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages; return each document's word counts and remaining-text digest."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    text_digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    deduplicated_df = remove_repeated_passages(documents, WINDOW_WORDS)
    return deduplicated_df.select("doc_id", "n_words", "n_removed", text_digest)


def top_inner_products(spark: SparkSession, source: str) -> DataFrame:
    """Find the top-k neighbours of every twentieth vector by integer-quantized inner product."""

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * VECTOR_SCALE
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    embeddings = read_table(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_k(build_index(vectors), query_vectors, NEIGHBOURS, exclude_own_id=True)


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components_df = find_simhash_components(
        read_table(spark, source, "documents"), **SIMHASH_PARAMS
    )
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's cosine-similarity links within its label and its component."""
    embeddings = read_table(spark, source, "embeddings")
    return find_embedding_components(embeddings, MIN_COSINE, label_column="label")


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return pack_documents(read_table(spark, source, "documents")).drop("ids")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` and return each piece with its token ids and their checksum."""
    pieces_df = pack_in_hilbert_order(
        documents, Vocabulary.load(TOKENIZER_FILE, END_ID), SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_columns = ["sequence_id", "offset", "curve_key"]
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns, "ids"
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, colocating identical texts."""
    text = coalesce("text", lit("")).cast("binary")
    digests_df = read_table(spark, source, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    sharded_df = assign_shards(
        digests_df, SHARDS, col("size"), col("digest"), col("doc_id")
    )
    return sharded_df.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def token_file_digests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write token files to ``target``, read them back and return a checksum per document."""
    target = target or new_scratch_dir(spark, "token-files")
    documents = read_table(spark, source, "documents")
    write_token_files(documents, target, Vocabulary.load(TOKENIZER_FILE, END_ID))
    tokens_df = read_token_files(spark, target)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    plan_df = plan_mix(read_table(spark, source, "documents"), SOURCE_WEIGHTS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_model(spark: SparkSession, source: str) -> WindowClassifier:
    """Train the toxicity classifier on the corpus labels, excluding the held-out fold."""
    train_labels = read_table(spark, source, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, source, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    return score_toxicity(documents, toxicity_model(spark, source)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL, segmenting hostnames with unigrams from the page text."""
    pages = read_table(spark, source, "pages")
    unigrams = count_words(pages, regexp_replace("html", "<[^<>]*>", " "))
    rules = create_small_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(pages.select("page_id", "url"), rules, unigrams).drop("url")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
