"""Versioned output folders on any Hadoop file system.

Spark's ``overwrite`` deletes the old output before the new one exists, so a failure in between
loses both. Here every write goes to a new folder and is committed by its ``_SUCCESS`` marker.
Versions are never deleted or rewritten. Concurrent writers are not supported.

Before each write, a head file records the active versions and the pending one. Reads and writes
check only these, regardless of history length. If the head file is missing or corrupt, the state
is recovered from the markers.
"""

from __future__ import annotations

import json
import re
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Label prefix for change sets, which apply on top of earlier versions. Any other version is a
# full snapshot that replaces them.
CHANGES_PREFIX = "changes-"

_HEAD_FILE = "_head.json"
_METADATA_FILE = "description.json"
_VERSION_NAME = re.compile(r"v(?P<number>[0-9]{8})-(?P<label>[A-Za-z0-9_.-]+)")


@dataclass(frozen=True, order=True)
class Version:
    """The version number, label and path of a single write."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A folder that stores successive versions of an output as ``v00000001-<label>``, etc."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def finished(self) -> list[Version]:
        """Return all committed versions, oldest first. This lists the entire history."""
        markers = self._glob(f"v*/{SUCCESS_MARKER}")
        return self._versions([marker.getParent().getName() for marker in markers])

    def in_force(self) -> list[Version]:
        """Return the latest committed snapshot and later committed change sets, oldest first."""
        return self._in_force(self._recent())

    def latest(self) -> Version:
        """Return the latest committed version."""
        versions = self.in_force()
        if not versions:
            raise FileNotFoundError(f"no finished write in {self.path}")
        return versions[-1]

    def ends_with(self, label: str) -> bool:
        """Return whether the latest committed version (snapshot or change set) has this label."""
        return any(
            last.label in (label, CHANGES_PREFIX + label)
            for last in self.in_force()[-1:]
        )

    def next_path(self, label: str) -> str:
        """Register a new version and return its path. Uncommitted version numbers are skipped."""
        recent = self._recent()
        name = f"v{recent[-1].number + 1 if recent else 1:08d}-{label}"
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits and '_.-', not {label!r}"
            )
        active_names = [
            version.path.rpartition("/")[2] for version in self._in_force(recent)
        ]
        self.note(_HEAD_FILE, json.dumps([*active_names, name]))
        return f"{self.path}/{name}"

    def note(self, name: str, text: str) -> None:
        """Write or overwrite a small sidecar file next to the version folders."""
        self._create(f"{self.path}/{name}", text.encode(), overwrite=True)

    def finish_with(self, version_path: str, metadata: dict) -> None:
        """Write JSON metadata to a version's folder and commit the version."""
        self._create(
            f"{version_path}/{_METADATA_FILE}", json.dumps(metadata, indent=2).encode()
        )
        self._create(f"{version_path}/{SUCCESS_MARKER}", b"")

    def document(self, version: Version) -> dict:
        """Read the JSON metadata committed with a version."""
        return self._read_json(f"{version.path}/{_METADATA_FILE}")

    def _recent(self) -> list[Version]:
        """Return the head file's versions, committed or not, or all versions if it's unreadable."""
        if self._exists(f"{self.path}/{_HEAD_FILE}"):
            with suppress(Py4JJavaError, ValueError):
                return self._versions(self._read_json(f"{self.path}/{_HEAD_FILE}"))
        return self._versions([folder.getName() for folder in self._glob("v*")])

    def _in_force(self, versions: list[Version]) -> list[Version]:
        active_versions = []
        for version in reversed(versions):
            if self._exists(f"{version.path}/{SUCCESS_MARKER}"):
                active_versions.insert(0, version)
                if not version.label.startswith(CHANGES_PREFIX):
                    break
        return active_versions

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))

    def _read_json(self, path: str) -> dict | list:
        stream = self._files.open(self._hadoop_path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _create(self, path: str, content: bytes, overwrite: bool = False) -> None:
        stream = self._files.create(self._hadoop_path(path), overwrite)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def _glob(self, pattern: str) -> list:
        statuses = self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}"))
        return [status.getPath() for status in statuses or ()]

    def _versions(self, names: list[str]) -> list[Version]:
        matches = filter(None, map(_VERSION_NAME.fullmatch, names))
        return sorted(
            Version(int(m["number"]), m["label"], f"{self.path}/{m[0]}")
            for m in matches
        )
