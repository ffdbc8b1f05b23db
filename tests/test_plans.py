"""Test executed query plans for scan counts, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import cleaning, sessions
from shoptrail.plans.warehouse import create_table
from shoptrail.queries import behaviour, products, quality, reports, warehouse
from shoptrail.schema import DATE_PARTITIONS
from shoptrail.sources.tables import read_table
from tests.compare import plan_of, stored_steps


def get_final_plan(df) -> str:
    df.collect()
    return plan_of(df).partition("+- == Initial Plan ==")[0]


def collect_all_plans(build_df) -> str:
    """Return the concatenated plans of a query's materialized intermediate steps and final result."""
    with stored_steps() as steps:
        result_df = build_df()
    return "".join([*map(plan_of, steps), get_final_plan(result_df)])


def count_raw_event_scans(plan: str) -> int:
    return len(re.findall(r"FileScan .*raw_events", plan))


@pytest.fixture(autouse=True)
def whole_paths_in_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "query",
    [
        reports.top_categories,
        reports.rebuilt_session_summary,
        quality.null_rate_report,
        quality.imputed_revenue_share,
        warehouse.warehouse_reconciliation,
    ],
)
def test_raw_events_are_scanned_once(spark, small_dir, query):
    assert (
        count_raw_event_scans(collect_all_plans(lambda: query(spark, small_dir))) == 1
    )


def test_cleaning_sorts_once_after_shuffle_and_prunes_columns_for_medians(
    spark, small_dir
):
    plans = collect_all_plans(
        lambda: cleaning.clean_events(read_table(spark, small_dir, "raw_events"))
    )
    assert len(re.findall(r"WindowGroupLimit .* Final", plans)) == 1
    assert "ReadSchema: struct<product_id:string,price:double>" in plans


def test_partial_deduplication_runs_before_shuffle(spark, small_dir):
    plan = get_final_plan(
        cleaning.get_valid_unique_events(read_table(spark, small_dir, "raw_events"))
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange")[2])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = plan_of(products.top_products_per_category(spark, small_dir))
    assert (
        "PushedFilters: [IsNotNull(product_id), In(event_type, [purchase,view])]"
        in plan
    )
    assert (
        "ReadSchema: struct<event_type:string,product_id:string,category:string,price:double>"
        in plan
    )


def test_session_gap_sweep_uses_one_scan_and_one_sort(spark, small_dir):
    plan = get_final_plan(behaviour.session_gap_sweep(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Sort [")) == (1, 1)


def test_day_filter_prunes_partitions(awkward_events, tmp_path):
    table = create_table(str(tmp_path), awkward_events, DATE_PARTITIONS)
    assert re.search(
        r"PartitionFilters: \[[^]]*day#\d+ = 5", plan_of(table.read().filter("day = 5"))
    )


@pytest.mark.parametrize(
    "operator",
    [
        sessions.reconstruct_sessions,
        sessions.session_summary,
        cleaning.fill_missing_price,
    ],
)
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(
    spark, configure, operator
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )

    def make_skewed_key(remainder: int):
        return F.when(F.col("id") % 3 == remainder, "hot").otherwise(
            F.col("id").cast("string")
        )

    events_df = spark.range(0, 30_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("event_id"),
        make_skewed_key(0).alias("user_id"),
        make_skewed_key(1).alias("session_id"),
        make_skewed_key(2).alias("product_id"),
        F.lit("view").alias("event_type"),
        F.when(F.col("id") % 10 == 0, 1.0).alias("price"),
        F.timestamp_millis("id").alias("event_timestamp"),
    )
    joins = re.findall(r"SortMergeJoin\S*", get_final_plan(operator(events_df)))
    assert joins[0] == "SortMergeJoin(skew=true)"
