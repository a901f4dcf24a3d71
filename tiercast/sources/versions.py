"""Versioned outputs with atomic commits.

Each version is written to a new subfolder and becomes current when its numbered commit file appears
in ``_commits``. A failed job leaves the previous version current, a job can read the output it is
overwriting, and nothing under the caller's path is ever deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tiercast.sources import files


@dataclass(frozen=True)
class Version:
    """A version of the output at ``path``, with its subfolder name and commit metadata."""

    path: str
    number: int
    name: str
    details: dict[str, Any]

    @property
    def folder(self) -> str:
        """The folder containing this version's files."""
        return f"{self.path}/{self.name}"


def get_current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version at ``path``, or None if there are no commits."""
    latest_commit = files.get_last_matching_name(spark, f"{path}/_commits", "*.json")
    if latest_commit is None:
        return None
    return Version(path, **files.read_json(spark, f"{path}/_commits/{latest_commit}"))


def require_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version at ``path``, or raise ``FileNotFoundError``."""
    version = get_current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing has been saved at {path}")
    return version


@contextmanager
def write_version(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield a new version to write, and commit it if the block exits without an error.

    Its ``details`` are initialized from the current version and may be modified. If another writer
    commits first, the commit raises ``FileExistsError``.
    """
    current = get_current_version(spark, path)
    number, details = (current.number + 1, current.details) if current else (1, {})
    version = Version(path, number, f"v{number:06d}-{uuid.uuid4().hex[:8]}", details)
    yield version
    commit = {"number": number, "name": version.name, "details": version.details}
    files.write_json(spark, f"{path}/_commits/{number:012d}.json", commit)


def save_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Save a small record, such as model coefficients, replacing the previous one."""
    with write_version(spark, path) as version:
        version.details["record"] = record


def load_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the latest record saved by :func:`save_record`."""
    return require_version(spark, path).details["record"]
