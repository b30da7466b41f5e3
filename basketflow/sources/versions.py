"""Versions of tables that are made of folders, published alone or several at once.

A table's data lies in folders that never change after they are written. A small version
file names the folders that make up the table; readers follow the newest one. Writing that
file by a rename is the commit: a job that stops earlier leaves folders that nobody
reads and the table as it was.

Tables that change together have one commit as well. The version files of all but the first
name the first one's new version file, and count only once that file exists.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from basketflow.sources import fs

_FOLDER = "_versions"


class ChangedMeanwhile(RuntimeError):
    """Another job published a version after the one that a change was made from."""


class Versions:
    """The version files of the table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _valid(self) -> list[tuple[int, str, dict[str, Any]]]:
        """``number, file, version`` of the newest version, and none if there is none."""
        folder = f"{self.root}/{_FOLDER}"
        names = fs.list_files(self.spark, folder) if fs.exists(self.spark, folder) else []
        for name in sorted((n for n in names if n.endswith(".json")), reverse=True):
            version = json.loads(fs.read_text(self.spark, f"{folder}/{name}"))
            if not version["with"] or fs.exists(self.spark, version["with"]):
                return [(int(name.split("-")[0]), name, version)]
        return []

    def newest(self) -> tuple[int, Any]:
        """Number and content of the newest version; ``(0, None)`` before the first."""
        return next(((number, version["content"]) for number, _, version in self._valid()), (0, None))

    def change(self, content: Any, after: int) -> "Change":
        """Replacing version number ``after`` by ``content``, once it is published."""
        return Change(self, content, after)


@dataclass
class Change:
    """The next version of a table, not yet published."""

    table: Versions
    content: Any
    after: int
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def path(self) -> str:
        return f"{self.table.root}/{_FOLDER}/{self.after + 1:010d}-{self.name}.json"


def publish(*changes: Change) -> None:
    """Make all changes current at one moment, or none of them.

    The changes concern different tables. Raises ChangedMeanwhile if one of the tables has
    moved on since its change was made; run the job again then.
    """
    for change in changes:
        if change.table.newest()[0] != change.after:
            raise ChangedMeanwhile(f"{change.table.root} has a newer version than {change.after}")
    first, *others = changes
    for change in [*others, first]:
        waits_for = None if change is first else first.path
        fs.write_new(change.table.spark, change.path, json.dumps({"with": waits_for, "content": change.content}))
