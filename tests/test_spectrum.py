"""Singular values cost few shuffled bytes, and do not depend on how the work is divided."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from halfstar.operators import spectrum
from halfstar.operators.spectrum import singular_values
from halfstar.session import create_small_dataframe
from tests.support import list_scratch_files, session_settings, get_shuffle_write_bytes

MATRIX_ENTRY_SCHEMA = "user_id long, item_id long, value double"


def test_iterations_shuffle_neither_cells_nor_user_vectors(spark, no_broadcast):
    cells = spark.range(n_cells := 120_000).selectExpr(
        "id div 20 as user_id",
        "pmod(xxhash64(id), 50) * 20 + id % 20 as item_id",
        "xxhash64(id, 1) / 9e18 as value",
    )
    before = get_shuffle_write_bytes(spark)
    assert len(singular_values(cells, 10).collect()) == 10
    assert get_shuffle_write_bytes(spark) - before < 100 * n_cells


@pytest.mark.parametrize("keeps_partitions", ["true", "false"])
def test_finely_divided_work_gives_the_dense_values(
    spark, monkeypatch, keeps_partitions
):
    """With spread users, repeated pairs, extreme ids, and seats of unequal width."""
    sizes = dict(CHUNK_CELLS=200, MAX_TEAM_CELLS=500, MIN_TASK_CELLS=400, HOME_ITEMS=20)
    for name, size in sizes.items():
        monkeypatch.setattr(spectrum, name, size)
    draw = np.random.default_rng(0)
    ids = np.append([-(2**63), 2**63 - 1, 0], draw.integers(-(2**63), 2**63, 300))
    users, items = ((n * draw.random(1400) ** 4).astype(int) for n in (300, 55))
    values, (totals, counts) = draw.normal(size=1400), np.zeros((2, 300, 55))
    np.add.at(totals, (users, items), values)
    np.add.at(counts, (users, items), 1)
    dense = totals / counts.clip(1)

    rows = zip(ids[users].tolist(), ids[items].tolist(), values.tolist(), strict=True)
    with session_settings(
        spark, {"spark.sql.unionOutputPartitioning": keeps_partitions}
    ):
        found = singular_values(
            create_small_dataframe(spark, rows, MATRIX_ENTRY_SCHEMA), 10
        ).collect()
    expected = np.linalg.svd(dense, compute_uv=False)[:10]
    assert [row.singular_value for row in found] == approx(expected, rel=1e-8)
    assert found[0].total_squares == approx(np.square(dense).sum(), rel=1e-12)


@pytest.mark.parametrize("largest, attempts", [(20, [True]), (1e5, [True, False])])
def test_sums_are_rounded_only_if_harmless(
    spark, monkeypatch, tmp_path, largest, attempts
):
    monkeypatch.setattr(spectrum, "_lanczos", lanczos := Mock(wraps=spectrum._lanczos))
    draw = np.random.default_rng(0)
    left, right = (np.linalg.qr(draw.normal(size=(n, 130)))[0] for n in (130, 1300))
    expected = np.append(largest, 10 / np.arange(1, 130) ** 0.7)
    dense = left * expected @ right.T
    path = str(tmp_path / "cells.parquet")
    users, items = np.indices(dense.shape).reshape(2, -1)
    pq.write_table(
        pa.table(dict(user_id=users, item_id=items, value=dense.ravel())), path
    )
    found = singular_values(spark.read.parquet(path), 10).collect()
    assert [row.singular_value for row in found] == approx(expected[:10], rel=1e-3)
    assert [call.kwargs["rounds_sums"] for call in lanczos.call_args_list] == attempts


def test_a_spread_user_counts_as_one_row(spark, monkeypatch):
    monkeypatch.setattr(spectrum, "CHUNK_CELLS", 8)
    cells = create_small_dataframe(
        spark, [(7, item, 2.0) for item in range(25)], MATRIX_ENTRY_SCHEMA
    )
    assert singular_values(cells, 10).collect() == [(1, approx(10), approx(100))]


def test_values_that_do_not_settle_leave_no_tables(spark, monkeypatch):
    monkeypatch.setattr(spectrum, "MAX_ITERATIONS", 1)
    before = list_scratch_files(spark)
    with pytest.raises(RuntimeError, match="did not settle"):
        singular_values(
            create_small_dataframe(
                spark, [(1, 1, 1.0), (1, 2, 2.0)], MATRIX_ENTRY_SCHEMA
            ),
            1,
        )
    assert list_scratch_files(spark) <= before
