from pathlib import Path

import pytest

from halfstar import cli
from halfstar.plans import profiling_sql
from tests.support import assert_matches_sql


def test_exports_result_to_csv(spark, sample_dir, tmp_path):
    cli.main(
        ["user_stats", sample_dir, "--export", f"{tmp_path}/stats", "--format", "csv"]
    )
    exported_df = spark.read.csv(f"{tmp_path}/stats", header=True, inferSchema=True)
    assert_matches_sql(exported_df, profiling_sql.USER_STATS, sample_dir)


def test_parses_parameter_grids_as_lists():
    args = cli._build_parser().parse_args(
        ["run_study", "data", "--factor-counts", "4", "8"]
    )
    assert (args.factor_counts, args.penalties[-1], args.target) == ([4, 8], 10, 0.8649)


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    usage = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []
