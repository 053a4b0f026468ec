"""The operators of this package as named jobs over the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import lines, metric_tree, mixing, packing, pages, passages, private, repetition, shards, simhash, vectors, whitening
from meterwise.sources.tables import read_table


def vocabulary() -> str:
    """The vocabulary file that sequences are packed with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines and those that repeat, exactly or with few edits for their length, a line that appears earlier."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    removed = lines.removed_lines(docs, edits=2, span=12)
    return (
        docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
        .join(removed, "doc_id", "left")
        .select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), "removed")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left without the passages of 20 words and more that appear earlier, as a digest."""
    found = passages.without_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the verdict on every document."""
    return repetition.judged(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return packing.packed(packing.pieces(docs, vocabulary(), size=4096), size=4096)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as often as a mixture reads it that repeats no source more than 1.5 times."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    return mixing.mixed_documents(docs, most_passes=1.5).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three bits apart."""
    return simhash.near_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), shingle=3, max_bits=3)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards whose counts differ by one at most, equal texts together."""
    docs = shards.sized(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return shards.balanced_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    return private.personal_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extracted(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: equal labels and a cosine of at least 0.98."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]), least_cosine=0.98)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in their 32 leading principal components, each of variance 1."""
    return whitening.whitened(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), components=32, scale=64)


def greatest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the greatest inner products, in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).filter(whitening.usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x))
    return metric_tree.top_products(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0, count=5)
