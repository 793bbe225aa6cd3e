"""Pre-run data quality checks: orphaned foreign keys, unparseable dates, incomplete profiles and late-arriving data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, spark_partition_id

from panelmill.functions.dates import date_from_key, parse_date
from panelmill.operators.groups import group_mode
from panelmill.operators.joins import with_orphan_flag
from panelmill.operators.sets import union_all
from panelmill.operators.sizing import bounded_task_count
from panelmill.operators.skew import equi_join, skew_join
from panelmill.session import run_concurrently
from panelmill.sources.csv_files import TIME_FORMAT
from panelmill.sources.scratch import materialize, scratch_scope
from panelmill.sources.sinks import publish
from panelmill.sources.tables import PanelTables


class KeyRule(NamedTuple):
    """A foreign key check: values must exist in the parent column, among the rows matching the SQL ``parent_filter``."""

    table: str
    column: str
    parent_table: str
    parent_column: str
    parent_filter: str = "true"

    def flagged(
        self, df: DataFrame, tables: PanelTables, flag_column: str
    ) -> DataFrame:
        """Add ``flag_column``, which is true for rows that violate the rule."""
        parent_keys = (
            tables.read(self.parent_table)
            .filter(self.parent_filter)
            .select(self.parent_column)
        )
        return with_orphan_flag(df, self.column, parent_keys, flag_column)


class FormatRule(NamedTuple):
    """A format check: values must be parseable by ``parser``, which returns null for invalid input."""

    table: str
    column: str
    parser: Callable[[str], Column]

    def flagged(
        self, df: DataFrame, tables: PanelTables, flag_column: str
    ) -> DataFrame:
        """Add ``flag_column``, which is true for rows that violate the rule."""
        return df.withColumn(
            flag_column, isnotnull(self.column) & self.parser(self.column).isNull()
        )


ValidationRule = KeyRule | FormatRule

VALIDATION_RULES = (
    KeyRule("eventos_panelista", "evt_p_id", "panelistas", "p_id"),
    KeyRule(
        "eventos_panelista",
        "evt_enc_id",
        "catalogos",
        "cat_id",
        "cat_tipo = 'encuesta'",
    ),
    KeyRule("panelistas_variables_select", "pv_p_id", "panelistas", "p_id"),
    KeyRule("panelistas_devices", "pdev_p_id", "panelistas", "p_id"),
    KeyRule("daily_records", "panelist_code", "panelistas", "p_codigo"),
    KeyRule("behav_activity_ft", "panelist_key", "panelistas", "panelist_key"),
    KeyRule("behav_activity_ft", "device_key", "device_dm", "device_key"),
    FormatRule("behav_activity_ft", "activity_date_key", date_from_key),
    KeyRule("panelistas", "p_cam_id", "campanyas", "cam_id"),
    FormatRule("panelistas", "p_fecha_nacimiento", parse_date),
    KeyRule(
        "connector_mappings",
        "comp_destination_vd_id",
        "catalogos",
        "cat_id",
        "cat_tipo = 'variable'",
    ),
)

# All foreign keys to the members table, including two that the jobs do not require.
MEMBER_KEY_RULES = (
    *(
        rule
        for rule in VALIDATION_RULES
        if isinstance(rule, KeyRule) and rule.parent_table == "panelistas"
    ),
    KeyRule("geoloc_state", "panelist_code", "panelistas", "p_codigo"),
    KeyRule("mail_log", "mail_tags_panelist", "panelistas", "p_codigo"),
)


def validate_sources(
    tables: PanelTables,
    quarantine: str,
    rules: Sequence[ValidationRule] = VALIDATION_RULES,
) -> DataFrame:
    """Overwrite the quarantine with rows that violate a rule, and return counts for each validated column.

    Each quarantined row has its ``table_name``, the failed ``column_name`` and the full ``record`` as JSON.
    Nulls pass every rule and are counted separately. Fails fast with ``SchemaError`` on source schema drift.
    """
    spark = tables.spark
    rules_by_table = {
        rule.table: [other for other in rules if other.table == rule.table]
        for rule in rules
    }
    tables.check_schemas(
        sorted(
            {
                *rules_by_table,
                *(rule.parent_table for rule in rules if isinstance(rule, KeyRule)),
            }
        )
    )

    def write_quarantine() -> DataFrame:
        with scratch_scope(spark):
            invalid_dfs = run_concurrently(
                spark,
                [
                    partial(_find_invalid_rows, tables, *item)
                    for item in rules_by_table.items()
                ],
            )
            return publish(union_all(invalid_dfs), quarantine)

    def count_rows() -> DataFrame:
        return materialize(
            union_all(
                _count_rows_and_nulls(tables, *item) for item in rules_by_table.items()
            ),
            "totals",
        )

    quarantined, totals = run_concurrently(spark, [write_quarantine, count_rows])
    invalid_counts = quarantined.groupBy("table_name", "column_name").agg(
        expr("count(*) AS bad_rows")
    )
    return (
        totals.join(invalid_counts, ["table_name", "column_name"], "left")
        .fillna({"bad_rows": 0})
        .drop("table_name")
    )


def _find_invalid_rows(
    tables: PanelTables, table: str, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return one row per rule violation, using a single scan of all the table's columns."""
    df = tables.read(table)
    record_expr = f"to_json(struct({', '.join(df.columns)}), map('timestampNTZFormat', '{TIME_FORMAT}')) AS record"
    flag_columns = {rule.column: f"bad_{rule.column}" for rule in rules}
    for rule in rules:
        df = rule.flagged(df, tables, flag_columns[rule.column])
    failed_columns_sql = ", ".join(
        f"if({flag}, '{column}', NULL)" for column, flag in flag_columns.items()
    )
    return df.filter(" OR ".join(flag_columns.values())).selectExpr(
        f"'{table}' AS table_name",
        f"explode(array_compact(array({failed_columns_sql}))) AS column_name",
        record_expr,
    )


def _count_rows_and_nulls(
    tables: PanelTables, table: str, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Count rows and nulls for a table's validated columns, using a single scan of only those columns."""
    counts_sql = ", ".join(
        f"struct('{column}' AS column_name, count(*) AS total_rows, count_if({column} IS NULL) AS null_rows)"
        for column in (rule.column for rule in rules)
    )
    totals = tables.read(table).selectExpr(f"array({counts_sql}) AS counts")
    return totals.selectExpr(f"'{table}' AS table_name", "inline(counts)")


def compute_profile_coverage(tables: PanelTables) -> DataFrame:
    """Compute coverage, conflicting respondent counts and the most frequent answer per country and profile variable."""
    answers = tables.answers.dropna().withColumnRenamed("pv_p_id", "p_id")
    num_partitions = bounded_task_count(tables.answers)
    with_country = skew_join(
        answers, tables.members.select("p_id", "p_pais"), "p_id", tasks=num_partitions
    )

    # Deduplicate within each join partition first, so that a heavily duplicated row cannot overload a single task.
    locally_deduped = (
        with_country.withColumn("part", spark_partition_id())
        .repartition(num_partitions, "p_id", "part")
        .distinct()
    )
    deduped = (
        locally_deduped.drop("part")
        .repartition(num_partitions, "p_id", "pv_vd_id")
        .distinct()
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY p_id, pv_vd_id ORDER BY pv_valor) AS option"
    )
    group_keys = ["pv_vd_id", "p_pais"]
    ranked_answers = materialize(
        deduped.selectExpr(*group_keys, "pv_valor", row_number_expr), "answers"
    )

    respondent_counts = ranked_answers.groupBy(group_keys).agg(
        expr("count_if(option = 1) AS answered"),
        expr("count_if(option = 2) AS conflicting"),
    )
    modes = group_mode(ranked_answers, group_keys, "pv_valor").withColumnRenamed(
        "pv_valor", "commonest_value"
    )
    summary = materialize(
        equi_join(respondent_counts, modes, group_keys, null_safe=True), "coverage"
    )
    with_variable_names = skew_join(
        summary, tables.names("variable", "pv_vd_id", "vd_nombre"), "pv_vd_id", "left"
    )
    members_per_country = tables.members.groupBy("p_pais").agg(
        expr("count(*) AS members")
    )
    coverage_expr = "answered / members AS coverage"
    return skew_join(
        with_variable_names, members_per_country, "p_pais", null_safe=True
    ).selectExpr(
        "p_pais",
        "pv_vd_id",
        "vd_nombre",
        "answered",
        "conflicting",
        coverage_expr,
        "commonest_value",
    )


def compute_load_lateness(tables: PanelTables) -> DataFrame:
    """Compute the row count and cumulative share loaded per warehouse table and load delay in days.

    This shows how long to wait before a day's figures are final. Rows missing either date are excluded.
    """
    sources = {
        "daily_records": tables.daily_records.withColumnRenamed("record_date", "day"),
        "behav_activity_ft": tables.activity.withColumn(
            "day", date_from_key("activity_date_key")
        ),
    }
    delays = union_all(
        df.selectExpr(
            f"'{table}' AS table_name", "datediff(load_date, day) AS delay_days"
        )
        for table, df in sources.items()
    )
    counts = (
        delays.dropna()
        .groupBy("table_name", "delay_days")
        .agg(expr("count(*) AS loaded_rows"))
    )
    sum_template = "sum(loaded_rows) OVER (PARTITION BY table_name{})"
    return counts.selectExpr(
        "*",
        f"{sum_template.format(' ORDER BY delay_days')} / {sum_template.format('')} AS share_loaded",
    )


def count_erased_member_rows(tables: PanelTables) -> DataFrame:
    """Count the orphaned rows per table and erased member identifier, to show what still needs deleting."""
    join_keys = ["identifier_kind", "identifier"]

    def read_ids(table: str, column: str) -> DataFrame:
        return tables.read(table).select(column).toDF("id").dropna()

    def count_references(rule: KeyRule) -> DataFrame:
        counts = read_ids(rule.table, rule.column).groupBy("id").count()
        return counts.selectExpr(
            f"'{rule.table}' AS table_name",
            f"'{rule.parent_column}' AS identifier_kind",
            "string(id) AS identifier",
            "count AS remaining_rows",
        )

    def get_member_ids(id_column: str) -> DataFrame:
        return (
            read_ids("panelistas", id_column)
            .distinct()
            .selectExpr(f"'{id_column}'", "string(id)")
            .toDF(*join_keys)
        )

    # Pre-aggregate to reduce skew from hot keys. A single join for all tables, sized by row count, keeps sorts small.
    source_tables = ["panelistas", *(rule.table for rule in MEMBER_KEY_RULES)]
    num_partitions = bounded_task_count(
        union_all(
            tables.read(table).selectExpr("true AS row") for table in source_tables
        )
    )
    id_columns = dict.fromkeys(rule.parent_column for rule in MEMBER_KEY_RULES)
    references = union_all(map(count_references, MEMBER_KEY_RULES)).repartition(
        num_partitions, *join_keys
    )
    members = (
        union_all(map(get_member_ids, id_columns))
        .repartition(num_partitions, *join_keys)
        .withColumn("is_member", lit(True))
    )
    # Use a left join and null filter because Spark would push an anti join below the repartition.
    return (
        references.join(members, join_keys, "left")
        .filter("is_member IS NULL")
        .select(references.columns)
    )
