"""Formatting of sales forecasts and request errors as natural-language replies for managers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.numeric import per_unit

# Relative changes below this threshold are reported as no change.
_CHANGE_THRESHOLD = 0.02
_REQUEST_COLUMNS = ("request_id", "success", "county", "start_date", "error_code")


def compose_replies(forecasts: DataFrame) -> DataFrame:
    """Return each request's ``outlook`` by calendar day, its summary statistics and a text ``reply``.

    ``first_ds``, ``last_ds`` and ``daily_mean`` describe the history that the model was trained on.
    Negative forecasts are clipped to zero.
    """
    outlook = F.col("outlook")
    peak_offset = F.array_position(outlook, F.array_max(outlook)).cast("int") - 1
    results = forecasts.withColumn(
        "outlook", F.transform(outlook, lambda y: F.greatest(y, F.lit(0.0)))
    ).withColumns(
        {
            "success": F.isnull("error_code"),
            "forecast_total": F.aggregate(outlook, F.lit(0.0), lambda acc, y: acc + y),
            "peak_date": F.date_add("start_date", peak_offset),
        }
    )
    reply = F.when(
        F.col("success"),
        F.concat_ws(" ", _summary_text(), _comparison_text(), _warning_text()),
    ).otherwise(_error_text())
    return results.withColumn("reply", reply).select(
        *_REQUEST_COLUMNS, "forecast_total", "peak_date", "reply", "outlook"
    )


def compose_replies_by_sales_day(forecasts: DataFrame) -> DataFrame:
    """Like ``compose_replies``, for an ``outlook`` over upcoming sales days, whose dates are not known in advance."""
    total = F.aggregate("outlook", F.lit(0.0), lambda acc, y: acc + y)
    summary = F.format_string(
        "Sales in %s should come to about $%s over the %d sales days after %s, and to $%s on the last of them.",
        "county",
        F.format_number(total, 0),
        F.size("outlook"),
        F.date_format("start_date", "d MMMM yyyy"),
        F.format_number(F.element_at("outlook", -1), 0),
    )
    is_stale = F.datediff("start_date", "history_ds") > F.size("outlook")
    warning = F.format_string(
        "That rests on sales up to %s.", F.date_format("history_ds", "d MMMM yyyy")
    )
    reply = F.when(
        F.col("success"), F.concat_ws(" ", summary, F.when(is_stale, warning))
    ).otherwise(_error_text())
    results = forecasts.withColumns(
        {"success": F.isnull("error_code"), "forecast_total": total}
    )
    return results.select(
        *_REQUEST_COLUMNS, "forecast_total", reply.alias("reply"), "outlook"
    )


def _summary_text() -> Column:
    return F.format_string(
        "Sales in %s should come to about $%s in the %d days from %s, and peak at $%s on %s.",
        "county",
        F.format_number("forecast_total", 0),
        F.size("outlook"),
        F.date_format("start_date", "d MMMM yyyy"),
        F.format_number(F.array_max("outlook"), 0),
        F.date_format("peak_date", "EEEE d MMMM"),
    )


def _comparison_text() -> Column:
    """Return text comparing the forecast with the county's daily mean, or null if the county has no net sales."""
    change = (
        per_unit(F.col("forecast_total"), F.col("daily_mean") * F.size("outlook")) - 1
    )
    direction = F.when(change > 0, "above").otherwise("below")
    return F.when(
        F.abs(change) < _CHANGE_THRESHOLD, "That is in line with the usual level."
    ).when(
        change.isNotNull(),
        F.format_string(
            "That is %.0f%% %s the usual level.", 100 * F.abs(change), direction
        ),
    )


def _warning_text() -> Column:
    """Return a warning if the history spans under a year or is over a year from the start date; otherwise null."""
    days_from_history = F.greatest(
        F.datediff("first_ds", "start_date"), F.datediff("start_date", "last_ds")
    )
    return F.when(
        F.datediff("last_ds", "first_ds") < 365,
        "With under a year of history, it is a rough guide.",
    ).when(
        days_from_history > 365,
        "Over a year away from any sales on record, it is a rough guide.",
    )


def _error_text() -> Column:
    """Return the error message for missing request fields or insufficient sales history."""
    return (
        F.when(
            F.isnull("county") & F.isnull("start_date"),
            "Please name a known county and a date as YYYY-MM-DD.",
        )
        .when(F.isnull("county"), "Please name a known county.")
        .when(F.isnull("start_date"), "Please give a start date as YYYY-MM-DD.")
        .otherwise(
            F.format_string(
                "There are too few sales on record for %s to make a forecast.", "county"
            )
        )
    )
