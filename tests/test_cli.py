"""The command line lists every job and runs one over a data folder."""

from __future__ import annotations

from sextant.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    jobs = available_jobs()
    for name in ("longest_stay_job", "word_count", "kmeans_sweep_job", "stream_restart"):
        assert name in jobs and name in out
    assert not any(name.startswith(("run_", "_")) for name in jobs)
