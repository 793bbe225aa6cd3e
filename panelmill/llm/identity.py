"""Row keys for documents with null or duplicate ids, and collision-free names for helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Equal for duplicate rows, different for distinct texts with the same id, and never null.
ROW_KEY = "concat_ws(':', doc_id, xxhash64(text))"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
