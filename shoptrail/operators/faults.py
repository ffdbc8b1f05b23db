"""Inject faults into clean events to test cleaning and the quality gate at scale."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import format_timestamp
from shoptrail.operators.skew import count_row_copies, lookup, repeat_rows
from shoptrail.schema import EVENT_FIELDS
from shoptrail.workspace import materialize

# Fraction of corrupted rows assigned to each fault type, and the placeholder for a corrupted timestamp.
FAULT_SHARES = {
    "null_user": 0.3,
    "bad_timestamp": 0.3,
    "null_price": 0.2,
    "duplicate": 0.2,
}
INVALID_TIMESTAMP = "not-a-timestamp"


def _number_duplicates(events: DataFrame) -> DataFrame:
    """Number identical rows from 1 in ``copies``. Unique rows are detected by hash and assigned 1."""
    hashed = events.select(*EVENT_FIELDS, F.xxhash64(*EVENT_FIELDS).alias("content"))
    duplicates = materialize(
        hashed.groupBy("content").count().filter(F.col("count") > 1)
    )
    numbered = repeat_rows(
        count_row_copies(
            lookup(hashed, duplicates, ["content"], "left_semi"), EVENT_FIELDS
        ),
        "copies",
    )
    unique_rows = lookup(hashed, duplicates, ["content"], "left_anti").select(
        *EVENT_FIELDS, F.lit(1).alias("copies")
    )
    return unique_rows.unionByName(numbered)


def inject_quality_issues(
    events: DataFrame, dirty_rate: float = 0.05, seed: int = 42
) -> DataFrame:
    """Convert clean events to raw format and inject one ``fault`` into about ``dirty_rate`` of them.

    Faults are sampled from a hash of the seed, the row and its copy number. Row order, task retries and extra
    copies therefore never change a row's fault, and a heavily duplicated row cannot skew the fault distribution.
    """
    if not 0 <= dirty_rate <= 1:
        raise ValueError(f"dirty_rate must lie between 0 and 1, not {dirty_rate}.")
    random_value = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *EVENT_FIELDS, "copies"), 11
    ) / float(2**53)
    cutoffs = zip(FAULT_SHARES, accumulate(FAULT_SHARES.values()))
    sampled_fault = F.coalesce(
        *[
            F.when(F.col("draw") < cutoff * dirty_rate, name)
            for name, cutoff in cutoffs
        ],
        F.lit("none"),
    )

    fault = F.col("fault")
    raw_timestamp = F.when(fault == "bad_timestamp", INVALID_TIMESTAMP).otherwise(
        format_timestamp("event_timestamp")
    )
    return (
        _number_duplicates(events)
        .withColumn("draw", random_value)
        .withColumn("fault", sampled_fault)
        .withColumns(
            {
                "user_id": F.when(fault != "null_user", F.col("user_id")),
                "price": F.when(fault != "null_price", F.col("price")),
                "event_timestamp": raw_timestamp,
            }
        )
        .withColumn(
            "fault",
            F.explode(
                F.array_repeat(fault, F.when(fault == "duplicate", 2).otherwise(1))
            ),
        )
        .select(*EVENT_FIELDS, "fault")
    )
