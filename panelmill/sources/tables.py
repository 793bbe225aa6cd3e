"""Unified access to the panel's source tables, regardless of where each is stored."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from panelmill.operators.skew import find_hot_keys_per_table
from panelmill.session import run_concurrently
from panelmill.sources.files import exists, is_folder, join_path
from panelmill.sources.schemas import SCHEMAS

# Approximate micro-batch size when processing a file backlog, so that an interruption loses little work.
BYTES_PER_BATCH = 64 * 2**30


class SchemaError(ValueError):
    """Raised when a source table is missing or does not match its declared schema."""


def _source_table_property(table_name: str, description: str) -> property:
    return property(
        lambda tables: tables.read(table_name), doc=f"``{table_name}``: {description}"
    )


class PanelTables:
    """The twelve source tables of the panel database, the warehouse and the mail log.

    Each table is read from ``<folder>/<name>.parquet`` (a file or a directory of part files) with its declared
    schema, unless overridden by a DataFrame passed under its name: a JDBC scan, catalog table, stream or test data.
    """

    members = _source_table_property(
        "panelistas", "one row per member, identified by p_id and by p_codigo."
    )
    events = _source_table_property(
        "eventos_panelista", "invitations, answers and other member events."
    )
    answers = _source_table_property(
        "panelistas_variables_select", "profile answers, one per row."
    )
    app_devices = _source_table_property(
        "panelistas_devices", "installs of the panel's app."
    )
    geoloc = _source_table_property(
        "geoloc_state", "changes of the app's location permission."
    )
    daily_records = _source_table_property(
        "daily_records", "days on which a member's app shared data."
    )
    activity = _source_table_property(
        "behav_activity_ft", "metered activity, the largest table."
    )
    meter_devices = _source_table_property("device_dm", "one row per metered device.")
    mail_log = _source_table_property(
        "mail_log", "sends, opens, clicks, bounces and complaints."
    )
    campaigns = _source_table_property("campanyas", "one row per sign-up campaign.")
    mappings = _source_table_property(
        "connector_mappings",
        "which questionnaire variable fills which profile variable.",
    )
    catalog = _source_table_property(
        "catalogos", "the lookup lists: surveys, variables, locations and regions."
    )

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        unknown_tables = sorted(overrides.keys() - SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"Unknown source tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._given = overrides
        self._scans: dict[str, DataFrame] = {}
        self._hot_keys: dict[str, frozenset] = {}

    def replacing(self, **overrides: DataFrame) -> PanelTables:
        """Return a copy with the given tables overridden, for example by a streaming micro-batch."""
        return PanelTables(self.spark, self.folder, **{**self._given, **overrides})

    def path(self, table_name: str) -> str:
        """Return the path to a table's Parquet file or directory."""
        if self.folder is None:
            raise ValueError(
                f"Table {table_name} was not given and there is no folder to read it from."
            )
        return join_path(self.folder, f"{table_name}.parquet")

    def read(self, table_name: str) -> DataFrame:
        """Read a table by its source name. Files are listed once, so the whole job sees the same set."""
        if table_name in self._given:
            return self._given[table_name]
        if table_name not in self._scans:
            self._scans.setdefault(
                table_name,
                self.spark.read.schema(SCHEMAS[table_name]).parquet(
                    self.path(table_name)
                ),
            )
        return self._scans[table_name]

    def names(self, catalog_type: str, id_column: str, name_column: str) -> DataFrame:
        """Return the id-to-name lookup for a catalog type, such as ``encuesta`` or ``variable``."""
        return (
            self.catalog.filter(col("cat_tipo") == catalog_type)
            .select("cat_id", "cat_nombre")
            .toDF(id_column, name_column)
        )

    def arriving(
        self,
        table_name: str,
        input_path: str | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream a table from the Parquet files in ``input_path`` (default: its own path), reading each file once."""
        input_path = input_path or self.path(table_name)
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        # The file source only accepts directories and globs, so a single file needs a glob that matches only that file.
        path = (
            input_path
            if is_folder(self.spark, input_path)
            else f"{input_path[:-1]}[{input_path[-1]}]"
        )
        return (
            self.spark.readStream.schema(SCHEMAS[table_name])
            .options(**rate_limit, maxFileAge="36500d")
            .parquet(path)
        )

    def hot_keys(self, *columns: str) -> list[frozenset]:
        """Return the hot keys of each ``table.column``. The columns must share a data type. Results are cached."""
        uncached_columns = [
            column for column in dict.fromkeys(columns) if column not in self._hot_keys
        ]
        key_dfs = [
            self.read(table).select(name)
            for table, name in (column.split(".") for column in uncached_columns)
        ]
        self._hot_keys.update(zip(uncached_columns, find_hot_keys_per_table(*key_dfs)))
        return [self._hot_keys[column] for column in columns]

    def check_schemas(self, table_names: Iterable[str] = tuple(SCHEMAS)) -> None:
        """Validate the sources, raising ``SchemaError`` with every missing table, missing column and type mismatch.

        The Parquet reader fills a declared but missing column with nulls, so without this check a renamed column
        would produce a plausible but empty report.
        """
        errors_per_table = run_concurrently(
            self.spark, [partial(self._schema_faults, name) for name in table_names]
        )
        errors = [error for table_errors in errors_per_table for error in table_errors]
        if errors:
            raise SchemaError(
                "Sources don't match their declared schemas: " + "; ".join(errors)
            )

    def _schema_faults(self, table_name: str) -> list[str]:
        if table_name not in self._given and not exists(
            self.spark, self.path(table_name)
        ):
            return [f"{table_name} is not at {self.path(table_name)}"]
        df = (
            self._given[table_name]
            if table_name in self._given
            else self.spark.read.parquet(self.path(table_name))
        )
        actual_types = dict(df.dtypes)
        errors = []
        for field in StructType.fromDDL(SCHEMAS[table_name]):
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(
                    f"{table_name} lacks column {field.name} ({expected_type})"
                )
            elif actual_types[field.name] != expected_type:
                errors.append(
                    f"{table_name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
                )
        return errors
