"""Every job runs on an empty source and on a tiny source of odd rows."""

from __future__ import annotations

import pytest

from reelframe.__main__ import main
from reelframe.jobs import all_jobs

JOBS = list(all_jobs().items())

# made-up rows for the test: nulls, repeats, off-scale values, odd titles
TINY = dict(
    movies=[(1, "A (2020)", "Drama|Drama"), (2, None, None), (3, "B", "(no genres listed)"), (4, "C (2021) ", "Comedy||")],
    ratings=[(1, 1, 4.0, 1609459200), (1, 1, 4.0, 1609459200), (1, 2, 5.0, 1640995200), (2, 1, 3.5, 1672531300),
             (2, 4, 0.0, 1), (None, 1, 4.0, 5), (3, 9, 4.5, 1700000000), (1, 4, 2.5, 1672531400)],
    tags=[(1, 1, " Twist ", 1), (2, 1, None, 2), (1, 9, "", 3)],
    links=[(1, 11, None), (2, 11, 5)],
    genre_quotas=[("Drama", 2), ("Comedy", 1)],
)


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs_on_empty_tables(spark, make_source, name, job):
    src = make_source()
    job(spark, src).collect()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs_on_tiny_odd_tables(spark, make_source, name, job):
    src = make_source(**TINY)
    job(spark, src).collect()


def test_every_job_is_covered():
    assert len(JOBS) >= 80


def test_command_line_lists_and_runs(spark, make_source, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "genre_trends" in capsys.readouterr().out
    src = make_source(**TINY)
    out = tmp_path / "trends"
    assert main(["run", "genre_trends", src, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
    assert main(["run", "no_such_job", src]) == 2
