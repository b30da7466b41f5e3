"""Plain SQL statements of what the jobs compute, for checking them with an independent
engine (DuckDB) over the same tables registered as views under their names.

Each statement lives in ``sql/<job>.sql``; shared pieces such as ``{purchases}``
(valid purchase lines) or ``{rank}`` (the list ranking) live in ``sql/_<piece>.sql``
and are spliced in; ``{statement:<job>}`` splices in the whole statement of another job.
"""

from __future__ import annotations

import re
from importlib import resources


PIECES = ("catch_up_batch", "run_batches", "run_purchases", "daily_rank", "hits", "purchases",
          "rank", "latest_batch", "import", "upsert")


def _read(name: str) -> str:
    return resources.files("basketflow.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The SQL text of job ``name`` with its shared pieces filled in."""
    text = re.sub(r"\{statement:(\w+)\}", lambda m: statement(m.group(1)), _read(name))
    for _ in range(3):
        for piece in PIECES:
            marker = "{" + piece + "}"
            if marker in text:
                text = text.replace(marker, _strip_comments(_read("_" + piece)))
    return text


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    folder = resources.files("basketflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
