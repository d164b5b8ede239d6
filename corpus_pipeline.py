"""From raw documents to packed training sequences.

Each stage gets what the one before it kept and returns documents, except the
last, which returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.decontamination import without_passages
from zonal.llm.packing import pack
from zonal.llm.quality import good_documents
from zonal.llm.simhash import without_near_duplicates
from zonal.llm.tokens import word_tokenizer_file
from zonal.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents outside the usual range of their language and source."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs, words_per_shingle=4, distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that mostly consist of them."""
    clean = without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return clean.withColumns({c: F.coalesce(F.length("text").cast(kind), c) for c, kind in docs.dtypes if c == "n_chars"})


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences of 4,096."""
    return pack(docs, word_tokenizer_file(), end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
