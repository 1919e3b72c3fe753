"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the `documents` columns. Nulls, duplicate rows and empty tables are
handled as documented by the operators in `platewatch.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm.decontamination import drop_contaminated
from platewatch.llm.language import filter_known_languages, train_language_model
from platewatch.llm.near_duplicates import drop_near_duplicates
from platewatch.llm.queries import packed_pieces
from platewatch.llm.substrings import remove_repeated_passages
from platewatch.llm.tables import read_table, read_and_repartition
from platewatch.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, including null text and text with no letters.

    The model is trained on documents with a `lang` label and classifies all documents by text only.
    """
    return filter_known_languages(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 35 words and drop documents left empty as a result.

    `n_chars` is updated to match the remaining text. Documents without repeated passages are
    unchanged, except that null text becomes an empty string.
    """
    metadata = F.struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", metadata), min_words=35
    )
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.where(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, with one row of token ids per document piece."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results under `spark.checkpoint.dir`."""
    docs = read_and_repartition(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
