"""Reader for the training corpus tables, each stored as ``NAME.parquet`` in a single folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.sources.files import join_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the corpus tables:

    - ``documents``: doc_id, text, lang, source, n_chars.
    - ``labels``: doc_id and the 0/1 labels quality and toxic, for a subset of the documents.
    - ``benchmark``: item_id and text of the evaluation items that must be excluded from training.
    - ``conversations``: conv_id, turn, role, text.
    - ``embeddings``: vec_id, embedding.
    """
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))
