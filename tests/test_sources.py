from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from halfstar.models.effects import EffectsModel, fit_effects
from halfstar.plans import effects, profiling
from halfstar.session import get_shared_dir, create_small_dataframe
from halfstar.sources import filesystem, keyed
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.tables import read_dev
from halfstar.sources.versions import (
    get_latest_version,
    new_version,
    read_table,
    write_table,
)
from tests.support import assert_rows, physical_plan, session_settings


def test_job_requires_only_used_columns_and_widens_types(spark, tmp_path):
    minimal_df = create_small_dataframe(
        spark, [(1, 7, 4), (2, 7, 2)], "user_id int, item_id short, rating int"
    )
    minimal_df.write.parquet(f"{tmp_path}/dev_ratings.parquet")
    effects_df = effects.user_effects(spark, tmp_path)
    assert effects_df.dtypes[0] == ("user_id", "bigint")
    assert_rows(effects_df, [(1, 1, 1.0), (2, 1, -1.0)])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(profiling.user_stats(spark, sample_dir))
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    write_table(spark.range(2), path)
    with pytest.raises(KeyboardInterrupt), new_version(spark, path) as version:
        spark.range(5).write.parquet(version.folder)
        raise KeyboardInterrupt
    assert read_table(spark, path).count() == 2
    write_table(read_table(spark, path).filter("id = 1"), path)
    assert_rows(read_table(spark, path), [[1]])


def test_model_save_load_round_trip(spark, odd_dir, tmp_path):
    model = fit_effects(read_dev(spark, odd_dir))
    model.save(f"{tmp_path}/model")
    loaded = EffectsModel.load(spark, f"{tmp_path}/model")
    assert loaded.penalties == model.penalties
    assert_rows(loaded.as_table(), model.as_table().collect(), tolerance=0)


class TestKeyedTable:
    @pytest.fixture
    def batch(self, spark):
        return lambda *rows: create_small_dataframe(
            spark, rows, "key long, age long, value string"
        )

    @pytest.fixture
    def table(self, spark, batch, tmp_path):
        return KeyedTable(spark, f"{tmp_path}/table", batch().schema, ["key"], ["age"])

    def test_keeps_latest_records_after_replay_and_compaction(
        self, table, batch, monkeypatch
    ):
        monkeypatch.setattr(keyed, "MAX_PARTS", 2)
        assert table.read().isEmpty()
        first_df = batch((1, 5, "kept"), (2, None, "undated"), (3, 1, "untouched"))
        for df in (
            first_df,
            batch((1, 4, "late")),
            batch((2, 0, "dated"), (4, 1, "new")),
            first_df,
        ):
            table.merge(df)
        expected = [(1, 5, "kept"), (2, 0, "dated"), (3, 1, "untouched"), (4, 1, "new")]
        assert_rows(table.read(), expected)

    def test_failed_merge_leaves_table_unchanged(self, spark, table, batch):
        table.merge(batch((1, 1, "safe")))
        with pytest.raises(PySparkException, match="stopped"):
            failing_expr = "if(id = 7, raise_error('stopped'), 'lost') as value"
            table.merge(
                spark.range(8).selectExpr("id as key", "9L as age", failing_expr)
            )
        assert_rows(table.read(), [(1, 1, "safe")])

    def test_large_merges_rewrite_only_affected_buckets(
        self, spark, table, batch, tmp_path
    ):
        rows = [(key, 1, "old") for key in range(40)]
        table.merge(batch(*rows))
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            for age in range(2, 8):
                table.merge(batch((0, age, "new")))
        assert_rows(table.read(), [(0, 7, "new"), *rows[1:]])
        assert "Exchange" not in physical_plan(table.read())
        bucket_dirs = (
            get_latest_version(spark, f"{tmp_path}/table").facts["buckets"].values()
        )
        assert (
            sum(not path.startswith("v000001") for path in bucket_dirs)
            == 1
            < len(bucket_dirs)
        )
        assert len(list(tmp_path.glob("table/v*"))) <= keyed.RETAINED_VERSIONS + 2

    def test_interrupted_compaction_loses_no_data(
        self, table, batch, no_broadcast, monkeypatch
    ):
        def fail_on_compaction_commit(
            spark, path, text, create_text=filesystem.create_text
        ):
            if '"parts": []' in text:
                raise InterruptedError
            create_text(spark, path, text)

        table.merge(batch((1, 1, "old"), (2, 1, "old")))
        monkeypatch.setattr(filesystem, "create_text", fail_on_compaction_commit)
        with pytest.raises(InterruptedError):
            table.merge(batch((1, 2, "new")))
        assert_rows(table.read(), [(1, 2, "new"), (2, 1, "old")])

    def test_retains_files_from_previous_runs(
        self, spark, batch, tmp_path, no_broadcast
    ):
        for age in range(3):
            keyed_table = KeyedTable(
                spark, f"{tmp_path}/table", batch().schema, ["key"], ["age"], 1
            )
            keyed_table.merge(batch((1, age, "value")))
        assert len(list(tmp_path.glob("table/v*"))) == 3
