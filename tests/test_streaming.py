"""Tests that streaming jobs match batch results across incremental loads and restarts."""

import pyarrow as pa
import pytest

from halfstar.kernels.arrays import first_in_batch
from halfstar.models.effects import NO_PENALTIES, fit_effects
from halfstar.plans import effects
from halfstar.sources.tables import read_dev, read_holdout, read_input
from halfstar.streaming import (
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    serving,
    serving_sql,
)
from halfstar.streaming.runtime import STATE_SETTINGS
from tests.odd_tables import EXPORT_LINES, edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_input_file,
    session_settings,
)

SQL_BY_JOB = {
    ingest.stream_ingest_ratings: ingest_sql.INGESTED_RATINGS,
    monitoring.stream_item_stats: monitoring_sql.FEED_ITEM_STATS,
    monitoring.stream_rating_distribution: monitoring_sql.WEEKLY_RATING_DISTRIBUTION,
    serving.stream_score_requests: serving_sql.SCORED_REQUESTS,
    serving.stream_user_effects: serving_sql.UPDATED_USER_EFFECTS,
    serving.stream_daily_rmse: serving_sql.DAILY_ERRORS,
}


def simulate_lost_commit(output_dir, batch_id):
    """Delete a batch's commit log entry to simulate a crash between its write and its commit."""
    (commits_dir,) = output_dir.glob("checkpoints/*/commits")
    (commits_dir / str(batch_id)).unlink()
    for checksum in [
        *commits_dir.glob(f".{batch_id}.*"),
        *commits_dir.glob(f"{batch_id}.*"),
    ]:
        checksum.unlink()


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_incremental_result_matches_batch_after_crash(spark, tmp_path, job):
    tables = edge_case_tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    stream_inputs = {
        name: tables.pop(name) for name in ("rating_feed", "score_requests")
    }
    for name, rows in tables.items():
        append_input_file(data_dir, name, rows)

    with session_settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        for name, rows in stream_inputs.items():
            append_input_file(data_dir, name, rows[:90])
        job(spark, data_dir, output_dir)
        simulate_lost_commit(output_dir, 0)
        for name, rows in stream_inputs.items():
            append_input_file(data_dir, name, rows[90:])
        assert_matches_sql(job(spark, data_dir, output_dir), SQL_BY_JOB[job], data_dir)


def test_streams_pin_initial_model_version(spark, odd_dir, tmp_path, monkeypatch):
    model_dir = tmp_path / "models"
    output_dir = tmp_path / "output"
    data_dir = tmp_path / "data"
    model = fit_effects(read_dev(spark, odd_dir), NO_PENALTIES)
    model.save(f"{model_dir}/effects_model")
    monkeypatch.delattr(serving, "fit_effects")
    holdout_df = read_holdout(spark, odd_dir).select(
        "rating_id", "user_id", "item_id", "rating"
    )
    predictions_df = effects.predict_regularized(spark, odd_dir, model_dir=model_dir)
    assert_rows(predictions_df, model.predict(holdout_df).collect())

    requests = edge_case_tables()["score_requests"]
    append_input_file(data_dir, "score_requests", requests[:20])
    serving.stream_score_requests(spark, data_dir, output_dir, model_dir)
    effects.regularized_effects(spark, odd_dir, model_dir)
    append_input_file(data_dir, "score_requests", requests[20:])
    expected_df = model.predict(
        read_input(spark, data_dir, "score_requests").drop("requested_at")
    )
    assert_rows(
        serving.stream_score_requests(spark, data_dir, output_dir, model_dir),
        expected_df.collect(),
    )
    with pytest.raises(ValueError, match="another model"):
        serving.stream_score_requests(
            spark, data_dir, output_dir, tmp_path / "elsewhere"
        )

    for job in (serving.stream_user_effects, serving.stream_daily_rmse):
        assert_matches_sql(
            job(spark, odd_dir, model_dir=model_dir), SQL_BY_JOB[job], odd_dir
        )


def test_loads_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        "\r\n".join([*EXPORT_LINES[:2], EXPORT_LINES[1], ""])
    )
    assert_rows(
        ingest.load_new_files(spark, tmp_path / "inbox"), [("a.csv", 2, 0, 4.5)]
    )


def test_invalid_submissions_are_quarantined_once(spark, odd_dir, tmp_path):
    ingest.stream_ingest_ratings(spark, odd_dir, tmp_path)
    quarantine_df = spark.read.parquet(f"{tmp_path}/ingested").filter(
        "destination = 'quarantine'"
    )
    expected = {
        "missing_user": 2,
        "missing_item": 1,
        "missing_rating": 2,
        "out_of_range": 5,
    }
    assert_rows(quarantine_df.groupBy("reason").count(), expected.items())


def test_batch_is_deduplicated_before_shuffle():
    batch = pa.record_batch({"rating_id": [7] * 500 + [3, 7, 9]})
    (deduplicated,) = first_in_batch(iter([batch]), "rating_id")
    assert deduplicated["rating_id"].to_pylist() == [3, 7, 9]


def test_state_is_stored_on_disk_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    monitoring.stream_item_stats(spark, odd_dir, tmp_path)
    assert list(tmp_path.glob("checkpoints/*/state/**/*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_each_file_is_loaded_once(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    header = EXPORT_LINES[0]
    valid = EXPORT_LINES[1]
    malformed = "1,2,three"
    (inbox_dir / "again").mkdir(parents=True)
    assert ingest.load_new_files(spark, inbox_dir, output_dir).isEmpty()

    (inbox_dir / "a + b 100%.csv").write_text(
        f"{header}\n{valid}\n\n{valid}\n{malformed}\n"
    )
    ingest.load_new_files(spark, inbox_dir, output_dir)
    simulate_lost_commit(output_dir, 0)
    (inbox_dir / "again" / "a + b 100%.csv").write_text(f"{header}\n{valid}\n")
    (inbox_dir / "bare.csv").write_text(header)
    expected = [("a + b 100%.csv", 2, 1, 4.5), ("bare.csv", 0, 0, None)]
    assert_rows(ingest.load_new_files(spark, inbox_dir, output_dir), expected)
    assert_rows(ingest.load_new_files(spark, inbox_dir, output_dir), expected)
