"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the last one
returns their token pieces with a place in a sequence. ``run`` writes every stage's result
to the shared checkpoint folder and reads it again, so a lost executor costs no more than
the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import lines, mixing, packing, repetition, simhash
from meterwise.llm.jobs import vocabulary
from meterwise.session import run_folder
from meterwise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules on length, repetition and symbols."""
    return repetition.kept_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one, exactly or with few edits for their length."""
    left = lines.without_lines(docs, lines.removed_lines(docs, edits=2, span=12))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most three bits apart."""
    return simhash.first_of_groups(docs, shingle=3, max_bits=3)


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mixture reads them that repeats no source more than 1.5 times."""
    return mixing.mixed_documents(docs, most_passes=1.5).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences of 4096 tokens."""
    return packing.packed(packing.pieces(docs, vocabulary(), size=4096), size=4096)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_duplicates),
    ("mixing sources to target weights", source_mixture),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
