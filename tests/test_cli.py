"""The command line runs a job over a folder of tables."""

from tidewire.__main__ import jobs, main


def test_cli_lists_and_runs_jobs(spark, sf001, store, capsys):
    available = jobs()
    assert {"q1_article_volume", "monthly_refresh", "search_movies", "stream_article_volume"} <= set(available)
    assert "news_tables" not in available
    assert main(["count_movies", sf001, "--show", "1"]) == 0
    assert main(["q4_divisiveness", sf001, "--store", store, "--show", "2"]) == 0
    out = capsys.readouterr().out
    assert "1 rows" in out and "totalGoldstein" in out
