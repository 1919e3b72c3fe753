"""Queries that run each operator with production settings on the full tables of a dataset directory.

Large output columns are replaced with checksums; the underlying operators return the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm.decontamination import find_contamination
from platewatch.llm.example_pages import generate_example_pages
from platewatch.llm.language import identify_languages, train_language_model
from platewatch.llm.main_text import extract_main_text, train_block_tree
from platewatch.llm.near_duplicates import near_duplicate_groups
from platewatch.llm.packing import pack_documents
from platewatch.llm.quality import evaluate_quality
from platewatch.llm.substrings import remove_repeated_passages
from platewatch.llm.suffixes import remove_repeated_bytes
from platewatch.llm.tables import read_table, read_and_repartition, tokenizer_path
from platewatch.llm.token_counts import count_tokens
from platewatch.llm.toxicity import score_toxicity, train_toxicity_model

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEPARATOR_ID = 1


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the token limit."""
    path = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(read_and_repartition(spark, data_dir), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` 25% from training."""
    is_held_out = _in_fold(2, folds=4)
    model = train_language_model(
        read_table(spark, data_dir, "documents").where(~is_held_out)
    )
    predictions = identify_languages(read_and_repartition(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words and return counts and a checksum per document."""
    deduped = remove_repeated_passages(
        read_and_repartition(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the `held_out` 20% from training."""
    docs = read_and_repartition(spark, data_dir)
    is_held_out = _in_fold(0, folds=5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated strings of 200 or more bytes and return counts and a checksum per document."""
    deduped = remove_repeated_bytes(
        read_and_repartition(spark, data_dir).select("doc_id", "text")
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results per document, using `source` as the host."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = ["base_failed", "kept", "rule_failed", "host_failure_rate"]
    return evaluate_quality(read_and_repartition(spark, data_dir)).select(
        "doc_id", *metric_cols, *result_cols
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    tree = train_block_tree(generate_example_pages(spark))
    pages = extract_main_text(read_and_repartition(spark, data_dir, "pages"), tree)
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return near_duplicate_groups(read_and_repartition(spark, data_dir), shingle_words=2)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_and_repartition(spark, data_dir), benchmark)
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return pieces with token IDs and checksums."""
    pieces = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEPARATOR_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    location_cols = ["sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *location_cols, "ids"
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
