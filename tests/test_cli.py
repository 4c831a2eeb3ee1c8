"""Test the command-line interface on a synthetic dataset."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfrank.cli import main, parse_settings
from shelfrank.jobs import JOBS
from tests import shops


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    """Write source tables in which each of 500 accounts has bought three of 50 products."""
    folder = tmp_path_factory.mktemp("sample")
    users = [f"cust_{index:04d}" for index in range(500)]
    purchases = [
        (user, f"prod_{(index + offset) % 50}", 1)
        for index, user in enumerate(users)
        for offset in (0, 1, 7)
    ]
    tables = {
        "accounts": [{"account_id": user} for user in users],
        **shops.make_sales_tables(purchases),
    }
    for name, rows in tables.items():
        pq.write_table(shops.to_arrow_table(name, rows), folder / f"{name}.parquet")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("shelfrank.cli.build_session", lambda settings: spark)
        yield str(folder)


def test_show_filters_job_output_by_user(sample, tmp_path, capsys):
    main(
        [
            "run",
            "build_interactions",
            "--data",
            sample,
            "--output",
            str(tmp_path),
            "--rows",
            "0",
        ]
    )
    main(["show", "interactions", "--output", str(tmp_path), "--user", "cust_0007"])
    stdout = capsys.readouterr().out
    assert (
        1 <= stdout.count("cust_0007") == stdout.count("cust_") == stdout.count("prod_")
    )


def test_job_uses_model_saved_by_upstream_job(sample, tmp_path, capsys):
    input_paths = f"{tmp_path},{sample}"
    output_args = ["--output", str(tmp_path), "--rows", "0"]
    with pytest.raises(SystemExit):
        main(["run", "mf_recommend", "--data", input_paths, *output_args])
    assert "mf_user_factors is in none of" in capsys.readouterr().err

    main(["run", "mf_train", "--data", sample, "--set", "iterations=1", *output_args])
    main(["run", "mf_recommend", "--data", input_paths, "--set", "k=3", *output_args])
    query = """SELECT sum(size(top_recommendations)), (SELECT count(*) FROM models_mf)
               FROM mf_recommendations JOIN accounts ON user_id = account_id"""
    main(["sql", query, "--data", input_paths])
    assert "|1500|550|" in capsys.readouterr().out.replace(" ", "")


def test_list_prints_all_jobs(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"{name}(" in stdout for name in JOBS)


def test_settings_are_cast_to_job_parameter_types():
    settings = parse_settings(
        JOBS["mf_tune"], ["num_factors=8,16", "holdout_start=2025-06-01", "seed=3"]
    )
    assert settings == {
        "num_factors": [8, 16],
        "holdout_start": datetime(2025, 6, 1),
        "seed": 3,
    }
    assert parse_settings(JOBS["stream_purchases"], ["interval=5 minutes"]) == {
        "interval": "5 minutes"
    }
    assert parse_settings(JOBS["logistic_train"], ["balanced=false"]) == {
        "balanced": False
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["popular_products"], "--output is needed"),
        (["similar_products", "--set", "size=3"], "no setting 'size'"),
        (["similar_products", "--set", "k=many"], "k=many"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "unused"])
    assert complaint in capsys.readouterr().err
