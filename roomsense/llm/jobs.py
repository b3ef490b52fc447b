"""One job per operator: each reads a folder's tables, applies the operator to all rows and returns its result."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.decontamination import find_benchmark_passages
from roomsense.llm.exact_dedup import exact_duplicates
from roomsense.llm.jaccard_join import near_duplicate_groups
from roomsense.llm.language_id import fit_languages, identify_languages
from roomsense.llm.lexical_search import build_index, search_index
from roomsense.llm.line_dedup import drop_boilerplate_lines
from roomsense.llm.merkle import folded, merkle_proofs, path_digest, row_digest
from roomsense.llm.page_text import extract_pages
from roomsense.llm.piece_lattice import Pieces, decode_pieces, encode_pieces
from roomsense.llm.quality import score_quality
from roomsense.llm.secret_scan import scan_secrets, secret_report
from roomsense.llm.set_sketch import sketch_duplicate_groups
from roomsense.llm.token_store import read_token_store, tokenizer_json, write_token_store
from roomsense.session import new_work_dir, share_package


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/labels.parquet")


def quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    scored = score_quality(documents(spark, base_dir), labels(spark, base_dir))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the id of the identical document that stays."""
    marked = exact_duplicates(documents(spark, base_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near-identical documents (four-word shingles, similarity 0.85)."""
    return near_duplicate_groups(documents(spark, base_dir), size=4, percent=85)


def sketched_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near-identical documents (five-word shingles, similarity 0.85); the first stays."""
    groups = sketch_duplicate_groups(documents(spark, base_dir))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of likely secrets in every document."""
    return secret_report(scan_secrets(documents(spark, base_dir)))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece numbers of every document, and whether they decode to its text."""
    pieces = Pieces.load()
    decoded = decode_pieces(F.col("ids"), pieces) == F.coalesce("text", F.lit(""))
    encoded = encode_pieces(documents(spark, base_dir).select("doc_id", "text"), pieces)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", decoded.alias("round_trip"))


def token_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of every document to shard files and report what the files hold."""
    return read_token_store(*write_token_store(documents(spark, base_dir), tokenizer_json(), end_id=2))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it begins."""
    return find_benchmark_passages(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents."""
    docs = documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def site_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that are common on its source's pages."""
    return drop_boilerplate_lines(documents(spark, base_dir))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    share_package(spark)
    return extract_pages(spark.read.parquet(f"{base_dir}/pages.parquet"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, path = documents(spark, base_dir), new_work_dir(spark, "document-index")
    build_index(docs, path)
    found = search_index(spark, path, spark.read.parquet(f"{base_dir}/benchmark.parquet").select("item_id", "text"))
    return found.select("item_id", "rank", "doc_id", "score")


def manifest_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof of every document in the table's digest tree, and whether it still holds after a third of the texts lost their capitals."""
    docs = documents(spark, base_dir)
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest([*values[:-1], F.translate("text", string.ascii_uppercase, string.ascii_lowercase)]))
    leaf = row_digest(values)
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.coalesce(changed, leaf).alias("now"))
    proofs = merkle_proofs(rows, "leaf", "doc_id", "lang", carried=["now"])
    proofs = proofs.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded(F.col("path"), F.col("now")).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
