import pandas as pd
import pytest

from gapwright.cli import build_parser, main
from gapwright.jobs import JOBS


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_writes_result_alongside_other_output_tables(
    spark, small_dir, tmp_path, capsys
):
    main(
        [
            "flight_fast_share",
            "--data-dir",
            small_dir,
            "--out-dir",
            str(tmp_path),
            "--min-speed",
            "500",
        ]
    )
    assert (
        pd.read_parquet(tmp_path / "result").n_fast[0]
        == len(pd.read_parquet(tmp_path / "fast_flights"))
        > 0
    )
    assert "fast_share" in capsys.readouterr().out


def test_no_result_flag_skips_writing_result_table(spark, small_dir, tmp_path):
    main(
        [
            "flight_features_table",
            "--data-dir",
            small_dir,
            "--out-dir",
            str(tmp_path),
            "--no-result",
            "--show",
            "0",
        ]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["flights"]


def test_main_accepts_custom_job_registry(spark, tmp_path):
    def generate_numbers(spark, data_dir, n_rows: int = 1):
        """Return a DataFrame of sequential IDs."""
        return spark.range(n_rows)

    main(
        ["numbers", "--data-dir", "d", "--out-dir", str(tmp_path), "--n-rows", "3"],
        {"numbers": generate_numbers},
    )
    assert sorted(pd.read_parquet(tmp_path / "result").id) == [0, 1, 2]
