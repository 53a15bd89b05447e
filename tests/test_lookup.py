import pytest
from pyspark.sql import functions as F

from halfstar.operators import lookup
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups, broadcast_limit
from halfstar.session import create_small_dataframe
from tests.support import (
    assert_rows,
    physical_plan,
    session_settings,
    get_shuffle_write_bytes,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows skewed towards key 0, with some null keys and some missing from the lookup."""
    key = F.when(F.col("id") % 10 < 8, 0).when(F.col("id") % 10 == 8, F.col("id") % 70)
    return spark.range(2000).select("id", key.cast("long").alias("key"))


@pytest.fixture(scope="module")
def values(spark):
    return Lookup.build(
        spark.range(50).selectExpr("id as key", "id * 2 as value"), "key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "memory, operator", [(10_000, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_shuffled_lookup_matches_plain_join(
    rows, values, no_broadcast, monkeypatch, how, memory, operator
):
    monkeypatch.setattr(lookup, "MAX_HASHED_BYTES", memory)
    joined_df = join_lookups(rows, values, how=how)
    assert operator in physical_plan(joined_df)
    assert_rows(
        joined_df,
        rows.join(values.table, "key", how).select(joined_df.columns).collect(),
    )


def test_small_lookup_is_broadcast(rows, values):
    plan = physical_plan(join_lookups(rows, values))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_hot_key_is_salted_across_partitions(spark, rows, values, no_broadcast):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        sizes = (
            join_lookups(rows, values).groupBy(F.spark_partition_id()).count().collect()
        )
    assert max(size for _, size in sizes) < 0.2 * 2000


def test_size_estimate_includes_long_strings_and_arrays(spark):
    schema = "key long, text string, lists array<struct<names: array<string>>>"
    df = create_small_dataframe(
        spark, [(1, "x" * 700, [{"names": ["y" * 700]}]), (2, None, None)], schema
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert Lookup.measure(df.drop("text"), "key").fits_broadcast
        assert Lookup.measure(df.drop("lists"), "key").fits_broadcast
        assert not Lookup.measure(df, "key").fits_broadcast


@pytest.mark.parametrize(
    "setting, size", [("-1", -1), ("9", 9), ("512b", 512), ("3MB", 3 << 20)]
)
def test_broadcast_limit_uses_session_config(spark, setting, size):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == size


def test_detects_hot_key_without_counting_every_key(spark):
    skewed_df = spark.range(1_000_000).selectExpr("if(id % 10 = 0, 0, id) as key")
    bytes_before = get_shuffle_write_bytes(spark)
    shards = sorted(
        row._shards for row in HotKeys(skewed_df).shards(("key",)).collect()
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 1_000_000
    assert shards == [1] * 15 + [16]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookups_with_same_join_keys_shuffle_input_once(
    rows, values, no_broadcast, how
):
    other_lookup = Lookup.measure(
        values.table.filter("key > 9").toDF("key", "other"), "key"
    )
    joined_df = join_lookups(rows, values, other_lookup, how=how)
    assert physical_plan(joined_df).count("hashpartitioning") == 3
    expected_df = rows.join(values.table, "key", how).join(
        other_lookup.table, "key", how
    )
    assert_rows(joined_df, expected_df.select(joined_df.columns).collect())
