"""Queries that run each operator with production settings on a folder of tables and return an auditable report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from panelmill.llm.decontamination import find_leaks
from panelmill.llm.licenses import scan_licenses
from panelmill.llm.neighbour_graph import build_graph
from panelmill.llm.neighbour_search import nearest_neighbours
from panelmill.llm.ngram_model import score_documents, train_ngram_model
from panelmill.llm.packing import pack_pieces
from panelmill.llm.quality import (
    OFFENSIVE,
    grade_documents,
    labels_to_grades,
    train_quality_model,
)
from panelmill.llm.simhash import near_duplicate_groups
from panelmill.llm.substring_dedup import remove_repeated_passages
from panelmill.llm.tables import read_table
from panelmill.llm.tokenization import tokenize_into_pieces
from panelmill.llm.toxicity import score_toxicity, train_toxicity_model

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and report each document's removed word count and a hash of the remaining words."""
    normalized_text = r"trim(regexp_replace(coalesce(kept_text, ''), '[\\x20\\x09-\\x0D]{2,}|[\\x09-\\x0D]', ' '))"
    deduplicated = remove_repeated_passages(_read_texts(spark, sf_dir), window_words=20)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a trigram model trained on 90% of the corpus."""
    documents = _read_texts(spark, sf_dir).withColumn("held_out", _is_held_out(10))
    model = train_ngram_model(documents.filter("NOT held_out"), order=3)
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scored = score_documents(documents, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, allowing edits to up to 20% of the item's words."""
    return find_leaks(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of a grade above ``JUNK``, and a ``keep`` flag."""
    documents = _read_texts(spark, sf_dir)
    model = train_quality_model(
        documents, labels_to_grades(read_table(spark, sf_dir, "labels"))
    )
    graded = grade_documents(documents, model, min_grade=OFFENSIVE)
    return graded.selectExpr(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "tail_probability >= 0.5 AS keep",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group (Hamming distance up to 2)."""
    groups = near_duplicate_groups(
        _read_texts(spark, sf_dir), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(_read_texts(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on the labels of 80% of the corpus."""
    documents = _read_texts(spark, sf_dir)
    model = train_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").filter(~_is_held_out(5))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", _is_held_out(5).alias("held_out"), "score", predicted
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences declared in each document and their positions."""
    return scan_licenses(_read_texts(spark, sf_dir))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th embedding, using graph search."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        build_graph(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the 2048-token training sequences, with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(documents, tokenizer_file, SEQUENCE_TOKENS, end_id=0)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. Documents with a null id are always held out."""
    return expr(f"coalesce(crc32(string(doc_id)) % {num_folds} = 0, true)")
