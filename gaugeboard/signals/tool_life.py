"""Survival analysis of cutting tools, based on the operators' tool change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, desc, least, product, when

from gaugeboard.functions.times import local_literal

# Change reasons that count as tool failure. Any other reason leaves the lifetime right-censored.
FAILURE_REASONS = ("worn", "broken")

_SECONDS_PER_HOUR = 3600


def compute_tool_lifetimes(tool_changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each lifetime's ``machine_id``, ``life_hours`` (rounded up) and whether the tool ``failed`` by ``cutoff``.

    A lifetime may be logged several times and ends at its earliest change. Rows with a negative duration are dropped.
    """
    fitted_at = col("fitted_at")
    changed_at = col("changed_at")
    cutoff_at = local_literal(cutoff)
    valid_df = tool_changes.filter(
        (fitted_at < cutoff_at) & (changed_at.isNull() | (changed_at >= fitted_at))
    )
    lifetimes_df = valid_df.groupBy("tool_id", "machine_id", "fitted_at").agg(
        least(F.min(changed_at), cutoff_at).alias("ended_at"),
        F.min(when(col("reason").isin(*FAILURE_REASONS), changed_at)).alias(
            "failed_at"
        ),
    )
    life_hours = ceil(
        (col("ended_at") - fitted_at).cast("decimal(20, 6)") / _SECONDS_PER_HOUR
    ).cast("long")
    has_failed = col("failed_at").eqNullSafe(col("ended_at"))
    return lifetimes_df.select(
        "machine_id", life_hours.alias("life_hours"), has_failed.alias("failed")
    )


def estimate_survival_curves(lifetimes: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival curves per machine and for the whole plant (null ``machine_id``).

    Censored tools remain in the risk set for as long as they were observed. Lifetimes are pre-aggregated
    by hour, so the longest lifetime in hours bounds the number of rows per curve.
    """
    counts_df = lifetimes.groupingSets(
        [["machine_id", "life_hours"], ["life_hours"]], "machine_id", "life_hours"
    ).agg(
        count_if("failed").alias("failures"), count_if(~col("failed")).alias("censored")
    )
    machine_window = Window.partitionBy("machine_id")
    at_risk = F.sum(col("failures") + col("censored")).over(
        machine_window.orderBy(desc("life_hours"))
    )
    risk_table_df = counts_df.select(
        "machine_id", "life_hours", at_risk.alias("at_risk"), "failures", "censored"
    )
    survival = product(1 - col("failures") / col("at_risk")).over(
        machine_window.orderBy("life_hours")
    )
    return risk_table_df.withColumn("survival", survival)
