"""Replay a stored table as a stream to backfill a streaming job's tables or to test the job."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.workspace import ScratchFolder


def replay[Result](
    df: DataFrame,
    run_job: Callable[[DataFrame], Result],
    arrival: Column | None = None,
    deliveries: int = 2,
) -> Result:
    """Write ``df`` to a file stream source in ``deliveries`` batches, calling ``run_job`` after each one.

    The job therefore stops and resumes between batches. Rows are batched in ``arrival`` order, with equal
    timestamps in the same batch, or by row hash if ``arrival`` is omitted. Returns the result of the last run.
    """
    spark = df.sparkSession
    if arrival is None:
        split_key, low, high = F.hash(*df.columns), -(2**31), 2**31
    else:
        split_key = F.unix_micros(arrival)
        low, high = df.agg(F.min(split_key), F.max(split_key)).fillna(0).first()
    boundaries = [
        low + (high + 1 - low) * i // deliveries for i in range(deliveries + 1)
    ]

    with ScratchFolder(spark, "inbox") as source_dir:
        stream = spark.readStream.schema(df.schema).parquet(source_dir.folder)
        for start, end in pairwise(boundaries):
            df.filter((split_key >= start) & (split_key < end)).write.mode(
                "append"
            ).parquet(source_dir.folder)
            result = run_job(stream)
    return result
