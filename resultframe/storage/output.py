"""A commit log for updating an output location atomically.

Spark writes to a new directory under ``data/``. A small JSON manifest under ``commits/``, written last, lists
the directories that make up the output. Readers use the latest commit, so they never see a partial write
or a mix of old and new tables.
"""

import json
import re
import uuid
from collections import defaultdict

from pyspark.sql import SparkSession

from resultframe.storage.folder import Folder

# Entries written by this run, keyed by output location. Only these are ever deleted.
_MADE_IN_THIS_RUN: defaultdict[str, set[str]] = defaultdict(set)


class CommitLog:
    """The commit log of one output location. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._made_here = _MADE_IN_THIS_RUN[self.folder.full_path()]

    def current(self) -> dict:
        """Return the latest commit: its ``number``, its ``parts`` and any metadata added by the writer."""
        commit_files = [
            name
            for name in self.folder.names_in("commits")
            if re.fullmatch(r"\d{10}\.json", name)
        ]
        if not commit_files:
            return {"number": 0, "parts": []}
        return json.loads(self.folder.read_text(f"commits/{commit_files[-1]}"))

    def exists(self) -> bool:
        return self.current()["number"] > 0

    def has_begun(self) -> bool:
        """Return whether a write has started at this location, even if nothing has been committed yet."""
        return (
            any(
                re.fullmatch(r"\d{10}-[0-9a-f]{12}", name)
                for name in self.folder.names_in("data")
            )
            or self.exists()
        )

    def superseded(self) -> list[str]:
        """Return the data directories not referenced by the latest commit, for a retention policy to expire."""
        referenced_dirs = _get_part_folders(self.current())
        data_dirs = (f"data/{name}" for name in self.folder.names_in("data"))
        return [
            self.folder.path_of(name)
            for name in data_dirs
            if name not in referenced_dirs
        ]

    def new_folder(self, base_commit: dict) -> str:
        """Generate a data directory name for the commit after ``base_commit``. Names sort in commit order."""
        name = f"data/{base_commit['number'] + 1:010d}-{uuid.uuid4().hex[:12]}"
        self._made_here.add(name)
        return name

    def commit(
        self, base_commit: dict, parts: list[dict], keep_replaced: bool = True, **notes
    ) -> dict:
        """Commit ``parts``, each a dict with a ``folder`` key, as the version that replaces ``base_commit``.

        Superseded data written by this run is deleted once it is two commits old, so in-flight readers can
        finish, or immediately if ``keep_replaced`` is false. Data written by other runs is never deleted.
        """
        if self.current()["number"] != base_commit["number"]:
            raise RuntimeError(f"another writer changed {self.folder.path}")
        commit = {**notes, "number": base_commit["number"] + 1, "parts": parts}
        self.folder.create_text(
            _commit_file_path(commit),
            json.dumps(commit),
            f"commits/{uuid.uuid4().hex}.draft",
        )
        self._made_here.add(_commit_file_path(commit))

        retained_paths = {
            _commit_file_path(commit),
            _commit_file_path(base_commit),
            *_get_part_folders(commit),
        }
        if keep_replaced:
            retained_paths |= _get_part_folders(base_commit)
        for name in self._made_here - retained_paths:
            self.folder.remove(name)
        self._made_here &= retained_paths
        return commit

    def paths(self, parts: list[dict]) -> list[str]:
        return [
            self.folder.path_of(name)
            for name in sorted({part["folder"] for part in parts})
        ]


def _commit_file_path(commit: dict) -> str:
    return f"commits/{commit['number']:010d}.json"


def _get_part_folders(commit: dict) -> set[str]:
    return {part["folder"] for part in commit["parts"]}
