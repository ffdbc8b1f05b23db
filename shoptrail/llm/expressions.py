"""Array column expressions that stay fast on very long arrays."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_CHUNK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array with an associative ``combine``, starting from 0.

    Appending to an array copies it, so the scan runs in short chunks, each seeded with the preceding total.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(items), F.lit(SCAN_CHUNK))
        return F.transform(starts, lambda start: F.slice(items, start + 1, SCAN_CHUNK))

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = F.transform(
            chunks,
            lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        seeds = F.slice(scan(chunk_totals, F.lit(0)), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                seeds,
                lambda chunk, seed: F.slice(scan(chunk, seed), 2, SCAN_CHUNK),
            )
        )

    return let(let(values, split_into_chunks), scan_chunks)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as ``(value, start, end)`` structs.

    The pattern must not produce empty matches. Offsets are zero-based code points, and ``end`` is exclusive.
    """

    def make_span(value: Column, end: Column) -> Column:
        return F.struct(
            value.alias("value"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, make_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)
