"""The command-line runner lists every job with its description."""

import inspect

from halfhour import jobs
from halfhour.__main__ import available, main


def test_lists_every_job(capsys):
    names = available()
    expected = {
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    }
    assert set(names) == expected
    assert all(names[n] for n in ("quality_report", "stg_neso", "revision_history"))
    assert main(["--list"]) == 0
    assert "greenest_cheapest" in capsys.readouterr().out
