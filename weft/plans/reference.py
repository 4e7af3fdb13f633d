"""Reference SQL for jobs whose result can be stated as one query.

Each ``sql/<job>.sql`` file computes, over the input tables registered as views under
their own names, what the job of that name returns.  The tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job that has reference SQL."""
    folder = resources.files("weft.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
