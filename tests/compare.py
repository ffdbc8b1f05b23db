"""Helpers for comparing Spark results with DuckDB results or plain Python values."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shoptrail.queries.registry import Query
from shoptrail.sources.tables import TABLE_SCHEMAS, table_path
from shoptrail.workspace import run_concurrently

# Physical operators not allowed in any plan: all-pairs joins and those that convert rows to Python objects.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return pa.table(connection.sql(sql))


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as a string. After ``result`` is collected, this is the final executed plan."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_steps() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written to Parquet in the block. Their plans do not appear in the result's plan."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        yield written_dfs


def assert_scalable_plan(result: DataFrame) -> None:
    plan = plan_of(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in order, converting timestamps to naive UTC datetimes and lists to tuples."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).replace(tzinfo=None)
        return tuple(value) if isinstance(value, list) else value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[map(normalize, column.to_pylist()) for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for differences in summation order."""

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([value if not isinstance(value, float) else "" for value in row]),
            floats,
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    expected_rows = (
        as_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else map(tuple, expected)
    )
    actual_rows = sorted(as_tuples(actual), key=sort_key)
    expected_rows = sorted(expected_rows, key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has a scalable plan and matches the SQL result's column names, types and rows."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    assert_scalable_plan(result)
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"got {actual.schema}, expected {expected.schema}"
    assert_same_rows(actual, expected)


def assert_query_matches_sql(
    spark: SparkSession, query: Query, sql: str, *data_dirs: str
) -> None:
    """Assert that a query matches its reference SQL on each dataset, running them concurrently.

    Also check the plans of materialized intermediate results, once per distinct column list.
    """

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), data_dir, sql)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    with stored_steps() as written_dfs:
        run_concurrently(
            spark, *[partial(check_dataset, data_dir) for data_dir in data_dirs]
        )
    for df in {tuple(df.columns): df for df in written_dfs}.values():
        assert_scalable_plan(df)
