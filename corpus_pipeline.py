"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes all documents that the stage before it kept, decides over all of them, and hands on
the rest with the columns of ``documents``; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.decontamination import drop_contaminated
from roomsense.llm.exact_dedup import drop_exact_duplicates
from roomsense.llm.jaccard_join import drop_near_duplicates
from roomsense.llm.piece_lattice import Pieces, decode_pieces, encode_pieces
from roomsense.llm.quality import drop_low_quality
from roomsense.session import new_work_dir, share_package


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each set of identical texts."""
    return drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text into pieces and check that they decode to it: ``doc_id, n_tokens, ids, round_trip``."""
    pieces = Pieces.load()
    encoded = encode_pieces(docs.select("doc_id", "text"), pieces)
    return encoded.select(
        "doc_id",
        F.size("ids").alias("n_tokens"),
        "ids",
        (decode_pieces(F.col("ids"), pieces) == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality", good_quality),
    ("exact_copies", distinct_texts),
    ("near_copies", distinct_contents),
    ("benchmarks", without_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    share_package(spark)
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
