"""Registry of the queries that run on a directory of tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelmill.plans.audit import queries as audit
from panelmill.plans.extracts import derived, exports, lookups, selections, summaries
from panelmill.plans.intake import queries as intake
from panelmill.plans.mail import queries as mail
from panelmill.plans.meter import queries as meter
from panelmill.plans.models import queries as models
from panelmill.plans.recruitment import queries as recruitment
from panelmill.plans.run import Run
from panelmill.plans.sharing import queries as sharing
from panelmill.streaming import queries as streaming

Query = Callable[..., DataFrame]


def _collect_queries(*modules) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _collect_queries(
    recruitment, mail, meter, sharing, audit, intake, models, streaming
)
EXTRACTS = _collect_queries(selections, lookups, summaries, derived, exports)
QUERIES = {**JOBS, **EXTRACTS}


def run_query(name: str, spark: SparkSession, tables_dir: str, run: Run) -> DataFrame:
    """Run the named query, passing the run context (settings and date) only if it has a ``run`` parameter."""
    query = QUERIES[name]
    return (
        query(spark, tables_dir, run)
        if "run" in inspect.signature(query).parameters
        else query(spark, tables_dir)
    )
