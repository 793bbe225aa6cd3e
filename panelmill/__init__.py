"""Spark jobs for running a research panel: recruitment reports, mapping audits and meter analytics."""

from panelmill.settings import AuditSettings, StudySettings, Wave
from panelmill.sources.tables import PanelTables

__all__ = ["AuditSettings", "PanelTables", "StudySettings", "Wave"]
