"""Read and write spreadsheet-compatible CSV files with headers, round-tripping all values losslessly."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelmill.session import run_concurrently
from panelmill.sources.files import join_path
from panelmill.sources.sinks import replace_folder


@dataclass(frozen=True)
class CsvDialect:
    """CSV field separator and null marker. Empty strings are always written as ``""``."""

    separator: str = ","
    null_text: str = ""


DEFAULT_DIALECT = CsvDialect()
COMMA_NA = CsvDialect(",", "NA")
SEMICOLON_NA = CsvDialect(";", "NA")

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# With an empty nullValue, Spark also reads a quoted "" as null. With a sentinel that never occurs in the data,
# it still reads unquoted empty fields as null but preserves "" as an empty string.
_NULL_SENTINEL = "\0null\0"


def write_csv(
    rows: DataFrame, folder: str, dialect: CsvDialect = DEFAULT_DIALECT
) -> None:
    """Overwrite a CSV export folder. Every part file has a header, even if the export is empty.

    Unlike Spark's defaults, quotes are doubled per RFC 4180 and leading and trailing whitespace is preserved.
    """
    replace_folder(
        rows,
        folder,
        "csv",
        header=True,
        sep=dialect.separator,
        nullValue=dialect.null_text,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=TIME_FORMAT,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    dialect: CsvDialect = DEFAULT_DIALECT,
    unparsed: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files, validating their headers against the given schema.

    Malformed records fail the read unless ``unparsed`` names a string column in the schema to use as the
    corrupt record column. ``line_breaks`` allows multiline values, which limits each file to a single task;
    otherwise large files are split.
    """
    return spark.read.csv(
        str(path),
        schema,
        header=True,
        enforceSchema=False,
        sep=dialect.separator,
        nullValue=dialect.null_text or _NULL_SENTINEL,
        escape='"',
        multiLine=line_breaks,
        mode="PERMISSIVE" if unparsed else "FAILFAST",
        columnNameOfCorruptRecord=unparsed,
    )


def format_dated_filename(report_name: str, export_date: date) -> str:
    """Format a date-stamped export filename, e.g. ``findings_2022_07_01.csv``."""
    return f"{report_name}_{export_date:%Y_%m_%d}.csv"


def write_dated_export(
    rows: DataFrame, folder: str, report_name: str, export_date: date
) -> DataFrame:
    """Write a report to a date-stamped CSV export and return a DataFrame that reads it back.

    Rerunning for the same date overwrites only that date's export.
    """
    path = join_path(folder, format_dated_filename(report_name, export_date))
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)


def write_exports(
    spark: SparkSession,
    exports: Mapping[str, DataFrame],
    folder: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> None:
    """Write multiple exports concurrently under ``folder``, each overwriting only its own subfolder."""
    run_concurrently(
        spark,
        [
            partial(write_csv, rows, join_path(folder, name), dialect)
            for name, rows in exports.items()
        ],
    )
