"""Data-quality checks returned as rows, with a helper that raises on failure."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class CheckFailed(RuntimeError):
    """Raised when one or more data-quality checks fail."""


def validate_funnel(funnel: DataFrame) -> DataFrame:
    """The three funnel checks as (check_name, passed) rows.

    not_empty: at least one row; has_stage_col: a ``stage`` column exists;
    no_negative_users: every users value is non-null and at least 0, and
    true when there is no users column.  One aggregate over the funnel.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if "users" in funnel.columns:
        aggs.append(
            F.coalesce(F.bool_and(F.col("users").isNotNull() & (F.col("users") >= 0)), F.lit(True)).alias("_users_ok")
        )
    else:
        aggs.append(F.lit(True).alias("_users_ok"))
    has_stage = "stage" in funnel.columns
    summary = funnel.agg(*aggs)
    return summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("not_empty").alias("check_name"), (F.col("_rows") > 0).alias("passed")),
                F.struct(F.lit("has_stage_col").alias("check_name"), F.lit(has_stage).alias("passed")),
                F.struct(F.lit("no_negative_users").alias("check_name"), F.col("_users_ok").alias("passed")),
            )
        )
    )


def raise_on_failed_checks(checks: DataFrame, what: str = "data") -> None:
    """Collect the (small) check rows and raise one error naming every failure."""
    rows = checks.collect()
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed(f"{what} failed checks: {', '.join(failed)}")
    log.info("%s passed checks: %s", what, ", ".join(r["check_name"] for r in rows))
