"""Formatting of report and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column) -> Column:
    """``x`` rounded half up to two decimals, both decimals shown ('0.13' for 0.125)."""
    return F.format_string("%.2f", F.round(x.cast("double"), 2))


def report_text(report_date: Column, dau: Column, views: Column, likes: Column,
                ctr: Column) -> Column:
    """'Feed <date>: DAU <dau>, views <views>, likes <likes>, CTR <ctr>'; CTR 'n/a' when NULL."""
    return F.concat(
        F.lit("Feed "), F.date_format(report_date, "yyyy-MM-dd"),
        F.lit(": DAU "), dau.cast("string"),
        F.lit(", views "), views.cast("string"),
        F.lit(", likes "), likes.cast("string"),
        F.lit(", CTR "), F.coalesce(two_decimals(ctr), F.lit("n/a")),
    )


def alert_text(metric: Column, value: Column, change: Column) -> Column:
    """'Metric <metric>: value <v>, change <c>%' with the change as a percentage."""
    return F.concat(
        F.lit("Metric "), metric,
        F.lit(": value "), two_decimals(value),
        F.lit(", change "), F.coalesce(two_decimals(change * 100.0), F.lit("n/a")),
        F.lit("%"),
    )
