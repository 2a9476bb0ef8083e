"""The command-line runner finds every job and runs one into an output folder."""

from __future__ import annotations

from screenmart.__main__ import available_jobs, main


def test_runner_lists_the_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert {"most_popular", "fact_movies", "filter_in", "costar_distance"} <= set(listed)
    assert set(listed) == set(available_jobs())


def test_runner_writes_the_result(spark, tiny_dir, scratch):
    main(["top_k_votes", tiny_dir, f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == available_jobs()["top_k_votes"](spark, tiny_dir).count()
