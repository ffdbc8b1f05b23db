import os

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.loading import SchemaMismatchError
from shoptrail.schema import DATE_PARTITIONS
from shoptrail.sources.catalog import column_report, crawl, create_unique_database
from tests.builders import time_at, data_file_mtimes, fact, make_facts
from tests.compare import as_tuples, assert_same_rows


def append_partitioned_parquet(df, path):
    df.write.mode("append").partitionBy(*DATE_PARTITIONS).parquet(str(path))


def test_crawl_registers_datasets_as_tables_and_is_idempotent(spark, tmp_path):
    events_df = make_facts(spark, fact("a"), fact("b", time_at(days=1)))
    database = create_unique_database(spark)
    append_partitioned_parquet(events_df, tmp_path / "fact_events")
    events_df.select("event_id").write.parquet(str(tmp_path / "event ids"))
    (tmp_path / "notes").mkdir()
    (tmp_path / "report.json").write_text("{}")
    mtimes_before = data_file_mtimes(tmp_path)

    for _ in range(2):
        tables = crawl(spark, str(tmp_path), database)
        assert [(table.name, tuple(table.partition_by)) for table in tables] == [
            ("event_ids", ()),
            ("fact_events", DATE_PARTITIONS),
        ]
        assert not any(table.added or table.vanished for table in tables)
        assert_same_rows(spark.table(f"{database}.fact_events"), events_df)
        assert spark.table(f"{database}.event_ids").count() == 2
    assert data_file_mtimes(tmp_path) == mtimes_before


def test_new_columns_are_added_and_missing_columns_are_retained_and_logged(
    spark, tmp_path, caplog
):
    database = create_unique_database(spark)
    append_partitioned_parquet(make_facts(spark, fact("old")), tmp_path / "events")
    crawl(spark, str(tmp_path), database)
    evolved_df = (
        make_facts(spark, fact("new", time_at(days=1)))
        .drop("category")
        .withColumn("currency", F.lit("EUR"))
    )
    append_partitioned_parquet(evolved_df, tmp_path / "events")

    (table,) = crawl(spark, str(tmp_path), database)
    assert "category" in caplog.text
    result_df = spark.table(table.qualified_name).select(
        "event_id", "category", "currency"
    )
    assert_same_rows(result_df, [("old", "kitchen", None), ("new", None, "EUR")])
    changes_df = column_report(spark, table).filter("change_kind <> 'kept'")
    assert as_tuples(changes_df) == [
        ("category", "vanished", 2, 1),
        ("currency", "added", 2, 1),
    ]


def test_schema_change_in_files_with_old_mtimes_is_detected_once(spark, tmp_path):
    database = create_unique_database(spark)
    append_partitioned_parquet(make_facts(spark, fact("old")), tmp_path / "events")
    crawl(spark, str(tmp_path), database)
    crawled_files = data_file_mtimes(tmp_path)
    append_partitioned_parquet(
        make_facts(spark, fact("copied")).withColumn("currency", F.lit("EUR")),
        tmp_path / "events",
    )
    for path in data_file_mtimes(tmp_path).keys() - crawled_files:
        os.utime(path, (1000, 1000))

    changes = [
        (table.added, table.vanished)
        for _ in range(2)
        for table in crawl(spark, str(tmp_path), database)
    ]
    assert changes == [(["currency"], []), ([], [])]
    assert_same_rows(
        spark.table(f"{database}.events").select("currency"), [(None,), ("EUR",)]
    )


def test_crawl_raises_on_column_type_change(spark, tmp_path):
    database = create_unique_database(spark)
    append_partitioned_parquet(make_facts(spark, fact("old")), tmp_path / "events")
    crawl(spark, str(tmp_path), database)
    append_partitioned_parquet(
        make_facts(spark, fact("new", time_at(days=1))).withColumn(
            "price", F.lit("free")
        ),
        tmp_path / "events",
    )
    with pytest.raises(SchemaMismatchError, match="price"):
        crawl(spark, str(tmp_path), database)
    assert_same_rows(spark.table(f"{database}.events"), make_facts(spark, fact("old")))


def test_crawl_rejects_table_name_registered_from_another_location(spark, tmp_path):
    database = create_unique_database(spark)
    for folder in ("ours", "theirs"):
        append_partitioned_parquet(
            make_facts(spark, fact(folder)), tmp_path / folder / "events"
        )
    crawl(spark, str(tmp_path / "theirs"), database)
    with pytest.raises(ValueError, match="was not registered from"):
        crawl(spark, str(tmp_path / "ours"), database)
