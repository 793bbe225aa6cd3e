"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from panelmill.llm.blocks import materialize_and_clean_shuffle
from panelmill.llm.decontamination import drop_contaminated
from panelmill.llm.quality import (
    OFFENSIVE,
    labels_to_grades,
    filter_by_quality,
    train_quality_model,
)
from panelmill.llm.queries import packing_plan
from panelmill.llm.simhash import drop_near_duplicates
from panelmill.llm.substring_dedup import remove_repeated_passages
from panelmill.llm.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels. Keep all if there are no labels."""
    model = train_quality_model(
        docs, labels_to_grades(read_table(spark, sf_dir, "labels"))
    )
    return filter_by_quality(docs, model, min_grade=OFFENSIVE)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier 20-word windows and update ``n_chars``. Drop documents that lose every word."""
    metadata = struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    ).alias("others")
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", metadata), window_words=20
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        "others.*", col("kept_text").alias("text")
    )
    result_df = filtered_df.withColumn("n_chars", length("text").cast("bigint"))
    return result_df.select(*(f"`{name}`" for name in docs.columns))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document chunk."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs
