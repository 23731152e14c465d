"""Versioned Parquet tables with atomic commits on any file system. Concurrent writers are not supported.

Each write goes to a new folder and becomes visible once its commit marker exists. Nothing is overwritten or deleted,
so a failed job leaves the last version intact and active readers keep their snapshot. Retention is left to the operator.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from groundplan import storage
from groundplan.operators.ordering import keep_max_per_key

# After this many upserts or appends, the next one compacts them into a single version.
MAX_PENDING_UPSERTS = 16
VERSION_COLUMN = "commit"
_FULL = "full"
CHANGE = "change"
# A compaction of appends is named with this prefix and the number of the first version it covers.
_COMPACTION_MARKER = "from"


def _covered_version_numbers(version: str) -> range:
    """Return the version numbers that ``version`` covers: its own and any compacted into it."""
    number, kind, _ = version.split("-")
    return range(
        int(
            kind.removeprefix(_COMPACTION_MARKER)
            if kind.startswith(_COMPACTION_MARKER)
            else number
        ),
        int(number) + 1,
    )


class CommitLog:
    """Tracks the committed versions of a folder and their commit metadata."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def versions(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        markers = (
            name
            for name, _ in storage.list_folder(f"{self.folder}/_commits")
            if name.endswith(".json")
        )
        return sorted(name.removesuffix(".json") for name in markers)

    def live_versions(self) -> tuple[list[str], list[str]]:
        """Return the latest full version, if any, and the later changes not superseded by compaction."""
        versions = self.versions()
        changes_start = max(
            (index + 1 for index, version in enumerate(versions) if _FULL in version),
            default=0,
        )
        changes: list[str] = []
        for version in reversed(versions[changes_start:]):
            if (
                not changes
                or _covered_version_numbers(version).stop
                <= _covered_version_numbers(changes[-1]).start
            ):
                changes.append(version)
        return versions[:changes_start][-1:], changes[::-1]

    def superseded(self) -> list[str]:
        """Return the folders of versions that new readers no longer need, which a retention policy can expire."""
        committed, (full, changes) = self.versions(), self.live_versions()
        return [
            self.location(version)
            for version in committed
            if version not in (*full, *changes)
        ]

    def location(self, version: str) -> str:
        """Return the folder that holds a version's data files."""
        return f"{self.folder}/{VERSION_COLUMN}={version}"

    def note(self, version: str) -> dict:
        """Return the commit metadata of a version."""
        with storage.open_file(f"{self.folder}/_commits/{version}.json") as file:
            return json.loads(file.read())

    def commit(self, version: str, metadata: dict | None = None) -> None:
        """Commit a staged version by publishing its marker file."""
        marker = f"{self.folder}/_commits/{version}"
        with storage.create_file(f"{marker}.draft") as file:
            file.write(json.dumps(metadata or {}).encode())
        storage.publish_file(f"{marker}.draft", f"{marker}.json")


def next_version(logs: Sequence[CommitLog], kind: str = _FULL) -> str:
    """Return a version name that sorts after every version in ``logs`` and cannot collide with an aborted write."""
    latest = max(
        (
            int(version.partition("-")[0])
            for log in logs
            for version in log.versions()[-1:]
        ),
        default=0,
    )
    return f"{latest + 1:08d}-{kind}-{storage.unique_name()[:12]}"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*columns).limit(0)


class VersionedTable:
    """A merge-on-read table consisting of its latest full version and the changes committed since.

    With ``keys``, whose values must not be null, changes are upserted by key. Otherwise they are appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.log = CommitLog(storage.qualify_path(spark, folder))

    def _scan(self, versions: list[str]) -> DataFrame:
        if not versions:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.log.folder)
        return reader.parquet(*map(self.log.location, versions))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.log.versions())

    def last_note(self) -> dict:
        """Return the metadata of the latest commit, or an empty dict if there are no commits."""
        versions = self.log.versions()
        return self.log.note(versions[-1]) if versions else {}

    def read(self) -> DataFrame:
        """Read the current snapshot of the table; later writes do not affect the result."""
        full, changes = self.log.live_versions()
        if not self.keys or len(full + changes) < 2:
            return self._scan(full + changes).select(*self.schema.names)
        changed = self._scan(changes)
        if len(changes) > 1:
            changed = keep_max_per_key(changed, self.keys, [VERSION_COLUMN])
        unchanged = self._scan(full).join(changed, self.keys, "left_anti")
        return unchanged.select(*self.schema.names).union(
            changed.select(*self.schema.names)
        )

    def replace(self, rows: DataFrame, metadata: dict | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._commit(self.stage(rows), metadata)

    def append(self, rows: DataFrame, metadata: dict | None = None) -> DataFrame:
        """Append ``rows`` to a table without keys and return the written rows.

        Compaction is tiered: versions that cover the same number of appends are merged. Both the number of folders
        a reader opens and the write amplification grow logarithmically with the number of appends.
        """
        written = self._commit(self.stage(rows, CHANGE), metadata)
        while (
            len(recent := self.log.live_versions()[1][-MAX_PENDING_UPSERTS - 1 :])
            > MAX_PENDING_UPSERTS
        ):
            if len(_covered_version_numbers(recent[0])) > len(
                _covered_version_numbers(recent[-1])
            ):
                break
            self.log.commit(
                self.stage(
                    self._scan(recent),
                    f"{_COMPACTION_MARKER}{_covered_version_numbers(recent[0]).start}",
                ),
                metadata,
            )
        return written

    def upsert(self, rows: DataFrame, metadata: dict | None = None) -> DataFrame:
        """Upsert ``rows`` (one per key) and return the written rows. Existing data is rewritten only on compaction."""
        written = self._commit(self.stage(rows, CHANGE), metadata)
        self.fold_upserts(metadata)
        return written

    def fold_upserts(self, metadata: dict | None = None) -> None:
        """Compact the table into a full version if more than ``MAX_PENDING_UPSERTS`` changes are pending."""
        if len(self.log.live_versions()[1]) > MAX_PENDING_UPSERTS:
            self.replace(self.read(), metadata)

    def read_version(self, version: str) -> DataFrame:
        """Read a single version, whether staged or committed."""
        return self._scan([version]).select(*self.schema.names)

    def _commit(self, version: str, metadata: dict | None) -> DataFrame:
        self.log.commit(version, metadata)
        return self.read_version(version)

    def stage(self, rows: DataFrame, kind: str = _FULL) -> str:
        """Write a version that stays invisible until it is committed to ``log``, and return its name."""
        version = next_version([self.log], kind)
        rows.select(*self.schema.names).write.parquet(self.log.location(version))
        return version


def save_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and return the rows read back from storage."""
    return VersionedTable(rows.sparkSession, folder, rows.schema).replace(rows)
