"""Small test corpora built from a synthetic vocabulary."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_folder

VOCABULARY = [
    prefix + suffix
    for prefix in "ba ke li mo nu pé ra so tü vi".split()
    for suffix in "dlmnrstxz"
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    seed: int, num_words: int, vocabulary: Sequence[str] = VOCABULARY
) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, Unicode and very long texts; null, negative and duplicate ids; and a duplicate row."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two  WORDS ",
        "no\xa0break here 😀 İß\x00",
        generate_text(9000, 30_000),
    ]
    duplicate_row = (first_id - 1, generate_text(9001, 60))
    id_edge_cases = [
        (None, generate_text(9002, 60)),
        (None, None),
        (-(2**63), generate_text(9003, 25)),
        (first_id - 1, generate_text(9004, 40)),
    ]
    return [*enumerate(texts, first_id), duplicate_row, duplicate_row, *id_edge_cases]


def read_sample_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{data_folder(scale)}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
