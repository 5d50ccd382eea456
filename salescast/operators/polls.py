"""File change detection from polls of the source directory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A check based only on file age misses changes that are older than this at poll time.
RECENT_SECONDS = 60


def get_last_seen_polls(polls: DataFrame) -> DataFrame:
    """Return the latest poll in which each file was present."""
    latest = F.max(F.struct("polled_at", "modified_at", "size_bytes")).alias("latest")
    return (
        polls.filter(F.isnotnull("modified_at"))
        .groupBy("file_name")
        .agg(latest)
        .select("file_name", "latest.*")
    )


def find_changes(polls: DataFrame, recent_seconds: float = RECENT_SECONDS) -> DataFrame:
    """Return the polls in which a file was ``new``, or ``modified`` since it was last seen.

    Polls are partitioned by file and day, and only each day's closing state is carried forward to the next.
    This avoids sorting a file's entire poll history in a single task.
    """
    present_polls = (
        polls.filter(F.isnotnull("modified_at"))
        .distinct()
        .withColumns(
            {
                "day": F.to_date("polled_at"),
                "state": F.struct("modified_at", "size_bytes"),
            }
        )
    )
    closing_states = present_polls.groupBy("file_name", "day").agg(
        F.max_by("state", "polled_at").alias("closing")
    )
    file_window = Window.partitionBy("file_name").orderBy("day")
    opening_states = closing_states.select(
        "file_name", "day", F.lag("closing").over(file_window).alias("opening")
    )

    file_day_window = Window.partitionBy("file_name", "day").orderBy("polled_at")
    age_seconds = (
        (F.col("polled_at") - F.col("modified_at"))
        .cast("decimal(20, 6)")
        .cast("double")
    )
    return (
        present_polls.withColumn("before", F.lag("state").over(file_day_window))
        .join(opening_states, ["file_name", "day"])
        .withColumn("before", F.coalesce("before", "opening"))
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .select(
            "file_name",
            "polled_at",
            F.when(F.isnull("before"), "new")
            .otherwise("modified")
            .alias("change_kind"),
            "modified_at",
            "size_bytes",
            age_seconds.alias("age_seconds"),
            (age_seconds <= recent_seconds).alias("is_recent"),
        )
    )
