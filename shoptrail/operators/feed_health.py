"""Detect feed issues that row-level checks miss: outages, duplicate files and inconsistent spellings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import fingerprint, total
from shoptrail.functions.times import (
    SECONDS_PER_HOUR,
    epoch_period_index,
    seconds_between,
)
from shoptrail.operators.skew import first_per_key, lookup, shuffle_once


def feed_outages(
    raw: DataFrame,
    as_of: datetime | None = None,
    baseline_days: int = 7,
    min_ratio: float = 0.25,
    min_baseline: int = 10,
) -> DataFrame:
    """Find runs of consecutive hours with abnormally low row volume, which a quality gate would not catch.

    An hour's baseline is the median row count of the same hour over the last ``baseline_days`` days on which it was
    not flagged, so a long outage never lowers the baseline. An hour is flagged if its count is below ``min_ratio``
    of the baseline, unless the baseline itself is below ``min_baseline``.

    Hours are evaluated up to the last complete hour at ``as_of``, so ongoing outages are reported.
    Without ``as_of``, they are evaluated up to the latest landing time.
    """
    hourly_counts = shuffle_once(
        raw.groupBy(
            epoch_period_index("landed_at", SECONDS_PER_HOUR).alias("hour")
        ).count()
    )
    last_hour = F.max("hour")
    if as_of is not None:
        last_hour = (
            epoch_period_index(
                F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)),
                SECONDS_PER_HOUR,
            )
            - 1
        )
        hourly_counts = hourly_counts.filter(F.col("hour") <= last_hour)
    calendar = hourly_counts.agg(
        F.explode(F.sequence(F.min("hour"), last_hour)).alias("hour")
    )

    def update_state(state: Column, day: Column) -> Column:
        """Append a low-volume day to ``low``; otherwise add it to ``baseline``, which is ordered newest first."""
        ordered = F.sort_array(state.baseline)
        count = F.size(state.baseline)
        median = (
            F.get(ordered, F.shiftright(count - 1, 1))
            + F.get(ordered, F.shiftright(count, 1))
        ) / 2
        flagged_state = state.withField(
            "low", F.concat(state.low, F.array(day.withField("usual", median)))
        )
        baseline = F.slice(
            F.concat(F.array(day.landed), state.baseline), 1, baseline_days
        )
        is_low = (median >= min_baseline) & (day.landed < min_ratio * median)
        return F.when(is_low, flagged_state).otherwise(
            state.withField("baseline", baseline)
        )

    initial_state = F.struct(
        F.array().cast("array<bigint>").alias("baseline"),
        F.array()
        .cast("array<struct<hour:bigint,landed:bigint,usual:double>>")
        .alias("low"),
    )
    # The data is already aggregated to one row per hour, so these groups and the unpartitioned window are small.
    low_hours = (
        hourly_counts.unionByName(calendar, allowMissingColumns=True)
        .groupBy("hour")
        .agg(total("count").alias("landed"))
        .groupBy(F.pmod("hour", F.lit(24)))
        .agg(F.sort_array(F.collect_list(F.struct("hour", "landed"))).alias("days"))
        .select(F.inline(F.aggregate("days", initial_state, update_state).low))
        .withColumn(
            "stretch", F.col("hour") - F.row_number().over(Window.orderBy("hour"))
        )
    )
    outages = low_hours.groupBy("stretch").agg(
        F.timestamp_seconds(F.min("hour") * SECONDS_PER_HOUR).alias("outage_start"),
        F.timestamp_seconds((F.max("hour") + 1) * SECONDS_PER_HOUR).alias("outage_end"),
        F.sum("landed").alias("landed_rows"),
        F.sum("usual").alias("usual_rows"),
    )
    return outages.drop("stretch")


def reuploaded_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file line for line, which per-file runs would publish twice.

    Each file is reduced to a 128-bit fingerprint of its numbered lines before anything is shuffled.
    """
    content_hash = F.concat_ws("/", *map(F.bit_xor, fingerprint("line_no", "line")))
    file_hashes = lines.groupBy("file_id").agg(
        content_hash.alias("content"), F.count("*").alias("line_count")
    )
    uploads = shuffle_once(
        files.select("file_id", "landed_at").join(file_hashes, "file_id")
    )
    originals = first_per_key(
        uploads.select("content", "landed_at", "file_id"), ["content"]
    )
    delay = seconds_between("first_landed_at", "landed_at")
    return (
        lookup(
            uploads,
            originals.toDF("content", "first_landed_at", "original_file_id"),
            ["content"],
        )
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "original_file_id", "line_count", delay.alias("delay_sec"))
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Map values that differ only in case, padding, accents or Unicode form to their most common spelling.

    Reports compare strings exactly, so each variant ends up in a separate group.
    """
    spellings = shuffle_once(df.filter(F.isnotnull(column)).groupBy(column).count())
    normalized = spellings.withColumn(
        "folded", F.collate(F.trim(column), "UNICODE_CI_AI")
    )
    canonical = first_per_key(normalized, ["folded"], [F.desc("count")]).toDF(
        "usual_spelling", "usual_row_count", "folded"
    )
    return (
        lookup(normalized, canonical, ["folded"])
        .filter(F.col(column) != F.col("usual_spelling"))
        .select(
            column,
            F.col("count").alias("row_count"),
            "usual_spelling",
            "usual_row_count",
        )
    )
