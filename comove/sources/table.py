"""Versioned tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a new directory
and becomes visible only once the commit marker for its version number points to it::

    prices/v000001-full-3fa1c2d4/     all rows
    prices/v000002-delta-90be77a1/    only the keys that changed
    prices/v000018-folded-5c0d13e9/   all deltas since the last full version, compacted
    prices/_v000018.commit            contains the text "v000018-folded-5c0d13e9"

Concurrency control is optimistic: a marker is created only if it is absent, so when two writers start from the
same snapshot, one fails.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comove.errors import SetupError, WriteConflict
from comove.operators.reshape import union_all
from comove.workspace import Folder

_COMMIT_MARKER_FORMAT = "_v{:06d}.commit"
_COMMIT_MARKER_PATTERN = re.compile(r"_v(\d+)\.commit")
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-(full|folded|delta)-[0-9a-f]{8}")


class Version(NamedTuple):
    number: int
    kind: str
    name: str


# Versions written by this process, keyed by table path. The process never deletes any other version.
_own_versions: dict[str, set[Version]] = {}


class Table:
    """A versioned Parquet table in which a write replaces all existing rows for the keys it contains.

    ``key`` need not be unique, but its columns must be non-null and each key must have few rows, such as the
    months of one pair. Without a key, upserts are append-only. ``folders`` lists the partition columns.

    The last ``kept_states`` snapshots are retained, so a reader survives one concurrent write. Older versions are
    deleted if this process wrote them; those from earlier runs need manual cleanup, see :meth:`expired_versions`.
    """

    max_deltas = 16
    kept_states = 2

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str] = (),
        folders: Sequence[str] = (),
    ):
        if not path:
            raise SetupError("The location of a table is not set.")
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.folders = list(folders)
        self._folder = Folder(spark, path)
        self._marked: dict[int, Version] = {}
        self._last_read: int | None = None

    def versions(self) -> list[Version]:
        """Return all committed versions that still exist, oldest first."""
        return list(self._newest_first())[::-1]

    def live_versions(self) -> list[Version]:
        """Return the versions that make up the current snapshot."""
        return _get_snapshot_versions(self._newest_first())

    def expired_versions(self) -> list[Version]:
        """Return the versions that no retained snapshot uses. Their directories and markers are safe to delete."""
        retained_versions = self._needed_versions()
        return [
            version for version in self.versions() if version not in retained_versions
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. While the deltas are small, the full version is scanned without a shuffle."""
        versions = self._state_to_read()
        if len(versions) < 2 or not self.key:
            return self._scan_all(versions).drop("_version")
        deltas_df = self._scan_all(versions[1:])
        unchanged_df = (
            self._scan(versions[0])
            .join(deltas_df, self.key, "left_anti")
            .select(*self.schema.names)
        )
        return unchanged_df.unionByName(self._newest_rows(deltas_df, len(versions) - 1))

    def read_all_written(self) -> DataFrame:
        """Scan the live versions, including superseded rows. Equivalent to :meth:`read` for insert-only tables."""
        return self._scan_all(self._state_to_read()).drop("_version")

    def lookup(self, keys_df: DataFrame, predicate: Column | None = None) -> DataFrame:
        """Return the current rows that match ``keys_df``, which contains some or all of the key columns.

        ``predicate`` is a filter on the key that is pushed down to the scan. All requested rows must satisfy it.
        """
        versions = self._state_to_read()
        df = self._scan_all(versions).where(
            F.lit(True) if predicate is None else predicate
        )
        return self._newest_rows(
            df.join(keys_df, keys_df.columns, "left_semi"), len(versions)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._commit(df, "full")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Write ``df`` incrementally, replacing existing rows with the same keys, and return the written rows."""
        written_df = self._commit(df, "delta" if self._newest_number() else "full")
        if len(self.live_versions()) > self.max_deltas:
            self._fold()
        return written_df

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Insert the rows whose key does not exist yet. The key must be unique."""
        return self._upsert_unless(df, self.read_all_written(), F.lit(True))

    def upsert_newer(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Upsert rows that are new or sort after the existing row by the ``order`` columns. The key must be unique."""
        old, new = _build_old_new_structs(order)
        return self._upsert_unless(df, self.read_all_written(), old >= new)

    def upsert_changed(self, df: DataFrame, within: DataFrame) -> DataFrame:
        """Upsert new or changed rows. ``within`` limits the lookup of existing rows. The key must be unique."""
        old, new = _build_old_new_structs(self.schema.names)
        return self._upsert_unless(df, self.lookup(within), old == new)

    def _upsert_unless(
        self, df: DataFrame, existing_df: DataFrame, skip_condition: Column
    ) -> DataFrame:
        key_conditions = [
            F.col(f"new.{name}") == F.col(f"old.{name}") for name in self.key
        ]
        return self.upsert(
            df.alias("new").join(
                existing_df.alias("old"), [*key_conditions, skip_condition], "left_anti"
            )
        )

    def _read_files(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def _write_files(self, df: DataFrame, path: str) -> None:
        # Sorting lets key lookups skip Parquet row groups and pages.
        sorted_df = df.sortWithinPartitions(
            *self.folders, *(self.key or self.schema.names[:1])
        )
        sorted_df.write.partitionBy(*self.folders).parquet(path)

    def _fold(self) -> None:
        """Compact deltas to keep reads fast. Rewrite the table only once they reach the size of the full version."""
        base, *deltas = self._state_to_read()
        if sum(
            self._folder.bytes_in(version.name) for version in deltas
        ) >= self._folder.bytes_in(base.name):
            self.replace(self.read())
        else:
            self._commit(
                self._newest_rows(self._scan_all(deltas), len(deltas)), "folded"
            )

    def _commit(self, df: DataFrame, kind: str) -> DataFrame:
        """Commit a version on top of the last snapshot read. Failed writes and empty deltas are cleaned up."""
        base_number = (
            self._newest_number() if self._last_read is None else self._last_read
        )
        number, self._last_read = max(self._marker_numbers(), default=0) + 1, None
        version = Version(number, kind, f"v{number:06d}-{kind}-{uuid.uuid4().hex[:8]}")
        version_dir = self._folder.child(version.name)
        try:
            self._write_files(df.select(*self.schema.names), version_dir.path)
            is_empty_delta = kind == "delta" and self._is_empty(version)
        except Exception:
            version_dir.remove()
            self._check_unchanged_since(base_number)
            raise
        if is_empty_delta:
            version_dir.remove()
            return self._no_rows()
        if self._newest_number() != base_number or not self._folder.create(
            _COMMIT_MARKER_FORMAT.format(number), version.name
        ):
            version_dir.remove()
            raise self._conflict()
        _own_versions.setdefault(self._folder.path, set()).add(version)
        self._settle()
        return self._scan(version)

    def _settle(self) -> None:
        """Run post-commit cleanup: delete the expired versions that this process wrote."""
        owned_versions = _own_versions.get(self._folder.path, set())
        if len(owned_versions) > self.kept_states:
            for version in sorted(owned_versions - self._needed_versions()):
                self._folder.child(
                    _COMMIT_MARKER_FORMAT.format(version.number)
                ).remove()
                self._folder.child(version.name).remove()
                owned_versions.discard(version)

    def _check_unchanged_since(self, base_number: int) -> None:
        if self._newest_number() != base_number:
            raise self._conflict()

    def _conflict(self) -> WriteConflict:
        return WriteConflict(
            f"Another writer has changed {self._folder.path} meanwhile, so nothing was written."
        )

    def _is_empty(self, version: Version) -> bool:
        """Check whether a version is empty. Only the first task can write an empty file, so multiple files imply rows."""
        written_df = self._scan(version)
        return len(written_df.inputFiles()) < 2 and written_df.isEmpty()

    def _needed_versions(self) -> set[Version]:
        versions = list(self._newest_first())
        return {
            version
            for offset in range(self.kept_states)
            for version in _get_snapshot_versions(versions[offset:])
        }

    def _state_to_read(self) -> list[Version]:
        versions = self.live_versions()
        self._last_read = versions[-1].number if versions else 0
        return versions

    def _marker_numbers(self) -> list[int]:
        return [
            int(match[1])
            for match in map(_COMMIT_MARKER_PATTERN.fullmatch, self._folder.names())
            if match
        ]

    def _newest_first(self) -> Iterator[Version]:
        for number in sorted(self._marker_numbers(), reverse=True):
            if number not in self._marked:
                # Skip incomplete markers left by interrupted writers; they only consume a version number.
                if not (
                    match := _VERSION_NAME_PATTERN.fullmatch(
                        self._folder.read_text(_COMMIT_MARKER_FORMAT.format(number))
                    )
                ):
                    continue
                self._marked[number] = Version(number, match[2], match[0])
            yield self._marked[number]

    def _newest_number(self) -> int:
        return next((version.number for version in self._newest_first()), 0)

    def _scan(self, version: Version) -> DataFrame:
        return self._read_files(f"{self._folder.path}/{version.name}")

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _scan_all(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return self._no_rows().withColumn("_version", F.lit(0))
        return union_all(
            self._scan(version).withColumn("_version", F.lit(version.number))
            for version in versions
        )

    def _newest_rows(self, df: DataFrame, n_versions: int) -> DataFrame:
        if n_versions > 1 and self.key:
            latest_version = F.max("_version").over(Window.partitionBy(*self.key))
            df = df.withColumn("_is_newest", F.col("_version") == latest_version).where(
                "_is_newest"
            )
        return df.select(*self.schema.names)


def _get_snapshot_versions(versions_desc: Iterable[Version]) -> list[Version]:
    """Given versions in descending order, return those that form the snapshot as of the newest, oldest first."""
    snapshot = []
    for version in versions_desc:
        if version.kind == "full":
            return [version, *snapshot]
        if not snapshot or snapshot[0].kind == "delta":
            snapshot.insert(0, version)
    return snapshot


def _build_old_new_structs(columns: Sequence[str]) -> list[Column]:
    return [
        F.struct(*(f"{alias}.{name}" for name in columns)) for alias in ("old", "new")
    ]


def publish(
    df: DataFrame, path: str, key: Sequence[str], folders: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written rows."""
    return Table(df.sparkSession, path, df.schema, key, folders).replace(df)
