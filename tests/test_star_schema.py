import pytest

from shoptrail.plans.star_schema import (
    FACTS,
    StarSchemaIntegrityError,
    join_dimensions,
    update_star_schema,
)
from shoptrail.plans.warehouse import create_table
from shoptrail.queries import warehouse
from shoptrail.schema import DATE_PARTITIONS
from shoptrail.sources.releases import open_release
from shoptrail.sources.tables import TABLE_SCHEMAS
from tests.builders import time_at, fact, make_facts, make_df, partition
from tests.compare import assert_query_matches_sql

KETTLE = ("kettle", "kitchen", 25.0)


def test_star_schema_values_match_reference_sql(spark, small_dir, awkward_dir):
    def query_without_surrogate_keys(spark, data_dir):
        return warehouse.warehouse_star_schema(spark, data_dir).drop(
            "user_key", "product_key"
        )

    assert_query_matches_sql(
        spark,
        query_without_surrogate_keys,
        warehouse.STAR_VALUES_SQL,
        small_dir,
        awkward_dir,
    )


def test_update_preserves_surrogate_keys_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    def update_and_record_keys(events_table):
        star = update_star_schema(
            events_table,
            make_df(spark, TABLE_SCHEMAS["product_catalog"], [KETTLE]),
            str(tmp_path / "star"),
        )
        rows = join_dimensions(star).collect()
        user_keys.update((row.user_id, row.user_key) for row in rows)
        product_keys.update((row.product_id, row.product_key) for row in rows)
        return star

    user_keys, product_keys = set(), set()
    events_df = make_facts(
        spark,
        fact("a"),
        fact("b", time_at(days=1), user_id="bob", product_id="unlisted"),
    )
    events_table = create_table(str(tmp_path / "events"), events_df, DATE_PARTITIONS)
    initial_star = update_and_record_keys(events_table)
    for user, product in (("abe", None), ("bob", "unlisted")):
        events_table = events_table.upsert(
            make_facts(
                spark, fact("b", time_at(days=1), user_id=user, product_id=product)
            ),
            ["event_id"],
        )
        star = update_and_record_keys(events_table)

    for key_pairs in (user_keys, product_keys):
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({key for _, key in key_pairs})
            == 3
        )
    assert star[FACTS].changed_since(initial_star[FACTS]) == [
        partition(time_at(days=1))
    ]
    assert update_and_record_keys(events_table) == star


def test_integrity_failure_blocks_release_and_next_update_recovers(spark, tmp_path):
    events_table = create_table(
        str(tmp_path / "events"), make_facts(spark, fact()), DATE_PARTITIONS
    )
    star_dir = str(tmp_path)
    with pytest.raises(StarSchemaIntegrityError, match="more than once"):
        update_star_schema(
            events_table,
            make_df(spark, TABLE_SCHEMAS["product_catalog"], [KETTLE, KETTLE]),
            star_dir,
        )
    assert open_release(spark, star_dir) == {}
    star = update_star_schema(
        events_table,
        make_df(spark, TABLE_SCHEMAS["product_catalog"], [KETTLE]),
        star_dir,
    )
    assert [row.list_price for row in join_dimensions(star).collect()] == [25.0]
