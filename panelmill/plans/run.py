"""Per-run query configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from panelmill.settings import AS_OF, AUDIT, STUDY, AuditSettings, StudySettings
from panelmill.sources.files import join_path
from panelmill.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Run:
    """The settings, as-of date and optional output folder for a query run."""

    study: StudySettings = STUDY
    audit: AuditSettings = AUDIT
    as_of: date = AS_OF
    outputs: str | None = None

    def output(self, spark: SparkSession, name: str) -> str:
        """Return the path for a named output, under ``outputs`` if set or in a scratch folder otherwise."""
        return join_path(self.outputs or create_scratch_folder(spark, name), name)


DEFAULT_RUN_CONTEXT = Run()
