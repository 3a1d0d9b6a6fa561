import gzip
import re
from pathlib import Path

import pytest

from reelrank import cli
from reelrank.jobs import JOBS
from reelrank.plans import statistics_sql
from tests.brute_force import errors, root_mean_square, select, solve_ridge
from tests.messy_tables import messy_tables
from tests.support import assert_same_rows, query_duckdb


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command_line: cli.main(command_line.split())


def test_cli_run_on_text_files(command, tmp_path, output, capsys, caplog):
    ratings, catalog = (
        "\n".join(row[-1] for row in messy_tables()[name])
        for name in ("rating_lines", "movie_lines")
    )
    (tmp_path / "ratings.txt.gz").write_bytes(gzip.compress(ratings.encode()))
    (tmp_path / "catalog.txt").write_text(catalog, encoding="utf-8")
    (tmp_path / "mine.txt").write_text(
        "\n".join(f"777::{item}::4" for item in range(1, 11))
    )
    input_args = f"--ratings {tmp_path}/ratings.txt.gz --catalog {tmp_path}/catalog.txt --new-ratings {tmp_path}/mine.txt"
    command(
        f"run {input_args} --output {output.path} --ranks 2 3 --iterations 2 --chart-length 4 --list-length 7"
    )
    summary = (output / "summary").read().first()
    assert (summary.n_chart, summary.n_recommendations) == (4, 7)
    assert summary.best_rank in (2, 3)
    assert "retrained_rmse" in capsys.readouterr().out
    assert "seconds spent on training and evaluation" in caplog.text


def test_cli_job_writes_output(command, messy_dir, output):
    command(
        f"job min_support_filter --data {messy_dir} --output {output.path} --set min_ratings=0"
    )
    assert_same_rows(
        (output / "min_support_filter/version=0").read(),
        query_duckdb(messy_dir, statistics_sql.ITEM_STATS),
    )


def test_every_job_is_listed_and_documented(command, capsys):
    command("list")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", job_docs, re.MULTILINE) == list(JOBS)
