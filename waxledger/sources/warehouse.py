"""Versioned Parquet tables with atomic multi-table commits.

A job writes its output to new folders and then adds one numbered commit file that lists the
folders of every table. Readers use the latest commit, so they never see partial output from a
failed job. Files are never overwritten or deleted.

Jobs may run concurrently if they write to different tables. Across applications, this requires a
file system whose rename fails when the destination exists, such as HDFS.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from enum import Enum, auto
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waxledger.operators.frames import union_all
from waxledger.operators.merge import absent_from, get_last_per_key, untouched_by
from waxledger.runtime import files
from waxledger.runtime.parallel import run_concurrently
from waxledger.runtime.scratch import scratch_scope
from waxledger.runtime.sizes import estimate_size_bytes, is_broadcastable
from waxledger.schema import STORED_TABLES, Table
from waxledger.sources.table_set import TableLayout, TableFolder, TableSet

MAX_FOLDERS_CONF_KEY = "spark.waxledger.maxFoldersPerTable"

_DEFAULT_MAX_FOLDERS = 16
_REWRITE_THRESHOLD_RATIO = 0.1
_TOMBSTONE_COLUMN = "_withdrawn"


class ConcurrentCommitError(RuntimeError):
    """Raised when another job modified a table that this job was writing. Retry the job."""


class WriteMode(Enum):
    REPLACE = auto()
    APPEND = auto()
    PATCH = auto()


@dataclass(frozen=True)
class TableWrite:
    """A write to a single table within a commit."""

    table: Table
    rows: DataFrame
    mode: WriteMode

    @classmethod
    def replace(cls, table: Table, df: DataFrame) -> TableWrite:
        """Overwrite the table with ``df``."""
        return cls(table, _cast_to_schema(df, table), WriteMode.REPLACE)

    @classmethod
    def append(cls, table: Table, df: DataFrame) -> TableWrite:
        """Append ``df``, whose keys must not already exist in the table."""
        return cls(table, _cast_to_schema(df, table), WriteMode.APPEND)

    @classmethod
    def patch(
        cls, table: Table, df: DataFrame, withdrawn: DataFrame | None = None
    ) -> TableWrite:
        """Upsert ``df`` and delete the keys in ``withdrawn``, writing only the changes."""
        changes = [_cast_to_schema(df, table).withColumn(_TOMBSTONE_COLUMN, lit(False))]
        if withdrawn is not None:
            changes.append(
                withdrawn.select(*table.key, lit(True).alias(_TOMBSTONE_COLUMN))
            )
        return cls(table, union_all(changes), WriteMode.PATCH)


@dataclass(frozen=True)
class Warehouse(TableSet):
    """A versioned snapshot of the tables at a location. Committing returns the next version."""

    spark: SparkSession
    location: str
    version: int
    entries: Mapping[str, Mapping[str, Any]]
    baselines: Mapping[str, int]

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Warehouse:
        """Open ``version``, or the latest by default. A new location is an empty version 0."""
        location = files.qualify_path(spark, str(location))
        if version is None:
            latest_file = files.find_last_glob_match(
                spark, f"{location}/_commits/*.json"
            )
            version = int(latest_file.removesuffix(".json")) if latest_file else 0
        if version == 0:
            return cls(spark, location, 0, {}, {})
        commit = json.loads(files.read_text(spark, _commit_path(location, version)))
        return cls(spark, location, version, commit["tables"], commit["baselines"])

    def has(self, table: Table) -> bool:
        return table.name in self.entries

    def layout(self, table: Table) -> TableLayout:
        if not self.has(table):
            return self._plain(table).layout(table)
        parts, patches = (
            [path if ":" in path else f"{self.location}/{path}" for path in paths]
            for paths in (
                self.entries[table.name]["parts"],
                self.entries[table.name]["patches"],
            )
        )
        return TableLayout(parts, patches)

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            return self._plain(table).read(table)
        return self._rows(table, self.layout(table))

    def added_since(self, snapshot: Warehouse, table: Table) -> DataFrame:
        """Return rows whose keys are not in ``snapshot``. Append-only changes need no anti join."""
        old_layout = snapshot.layout(table)
        new_layout = self.layout(table)
        if (
            new_layout.patches
            or new_layout.parts[: len(old_layout.parts)] != old_layout.parts
        ):
            return absent_from(self.read(table), snapshot.read(table), table.key)
        return self._scan(table, new_layout.parts[len(old_layout.parts) :])

    def superseded_folders(self, versions_to_keep: int = 1) -> list[str]:
        """List warehouse-managed folders referenced only by older versions, for manual cleanup.

        Baseline versions, which streams started from, are always retained.
        """
        versions = range(1, self.version + 1)
        retained_versions = {
            *versions[-max(versions_to_keep, 1) :],
            *self.baselines.values(),
        }
        unused_paths = self._folders(set(versions) - retained_versions) - self._folders(
            retained_versions
        )
        return sorted(
            f"{self.location}/{path}" for path in unused_paths if ":" not in path
        )

    def abandoned_folders(self, older_than: timedelta = timedelta(days=1)) -> list[str]:
        """List orphaned folders that no version references, such as the output of a failed job.

        ``older_than`` must exceed the longest job duration, because the folders of a running job
        are also unreferenced until it commits.
        """
        cutoff = datetime.now(timezone.utc) - older_than
        matches = files.list_glob_matches(
            self.spark, f"{self.location}/*/{'[0-9]' * 8}-*", cutoff
        )
        relative_paths = {"/".join(path.split("/")[-2:]) for path in matches}
        orphaned_paths = relative_paths - self._folders(range(1, self.version + 1))
        return sorted(f"{self.location}/{path}" for path in orphaned_paths)

    def baseline(self, name: str) -> Warehouse:
        """Return the snapshot pinned under ``name``, pinning the current version on first use."""
        if name not in self.baselines:
            return self._next_version({}, {name: self.version}).baseline(name)
        return Warehouse.open(self.spark, self.location, self.baselines[name])

    def create(
        self, tables: Iterable[Table] = STORED_TABLES, like: TableSet | None = None
    ) -> Warehouse:
        """Create the tables that do not exist yet, leaving existing tables unchanged.

        A new table is initialized from ``like`` if given, or else from a plain ``<table>.parquet``
        at the warehouse location. Otherwise it starts empty. This is a shallow clone: the source
        files are referenced in place, so they must not be moved or deleted.
        """
        table_folder = TableFolder(self.spark, self.location)

        def get_initial_layout(table: Table) -> TableLayout:
            if like:
                return like.layout(table)
            return (
                table_folder.layout(table) if table_folder.has(table) else TableLayout()
            )

        missing = (table for table in tables if not self.has(table))
        new_entries = {
            table.name: self._entry(table, get_initial_layout(table))
            for table in missing
        }
        return self._next_version(new_entries, {}) if new_entries else self

    def commit(self, writes: Iterable[TableWrite]) -> Warehouse:
        """Write the tables concurrently, then publish them in one atomic commit."""
        return self._next_version(
            dict(run_concurrently(self.spark, self._store, writes)), {}
        )

    def _folders(self, versions: Iterable[int]) -> set[str]:
        snapshots = (
            Warehouse.open(self.spark, self.location, version) for version in versions
        )
        entries = (
            entry for snapshot in snapshots for entry in snapshot.entries.values()
        )
        return {
            path for entry in entries for path in (*entry["parts"], *entry["patches"])
        }

    def _plain(self, table: Table) -> TableFolder:
        """Return the location as a ``TableFolder``, to read tables not registered in any commit."""
        table_folder = TableFolder(self.spark, self.location)
        if not table_folder.has(table):
            raise LookupError(f"{self.location} has no table {table.name}")
        return table_folder

    def _store(self, write: TableWrite) -> tuple[str, dict[str, Any]]:
        table = write.table
        old_layout = self.layout(table) if self.has(table) else TableLayout()
        if write.mode is WriteMode.APPEND and old_layout.patches:
            # Write a patch: in a part, the rows would be masked by earlier tombstones for their keys.
            write = TableWrite.patch(table, write.rows)
        folder = self._write(table, write.rows)
        layout = {
            WriteMode.REPLACE: TableLayout([folder]),
            WriteMode.APPEND: TableLayout([*old_layout.parts, folder]),
            WriteMode.PATCH: TableLayout(
                old_layout.parts, [*old_layout.patches, folder]
            ),
        }[write.mode]
        max_folders = int(
            self.spark.conf.get(MAX_FOLDERS_CONF_KEY, str(_DEFAULT_MAX_FOLDERS))
        )
        if self._needs_shuffle_to_read(table, layout):
            layout = self._rewritten(table, layout)
        elif len(layout.parts) + len(layout.patches) > max_folders:
            layout = self._compacted(table, layout)
        return table.name, self._entry(table, layout)

    def _needs_shuffle_to_read(self, table: Table, layout: TableLayout) -> bool:
        """Return whether the patch keys exceed the broadcast threshold, forcing a shuffle join."""
        if not (layout.parts and layout.patches):
            return False
        return not is_broadcastable(
            self._scan(table, layout.patches).select(*table.key)
        )

    def _compacted(self, table: Table, layout: TableLayout) -> TableLayout:
        """Compact the table's folders. The base part is kept if the rest are small next to it."""
        base = layout.parts[:1]
        parts = layout.parts[1:]
        patches = layout.patches
        delta_bytes = estimate_size_bytes(self._scan(table, [*parts, *patches]))
        if delta_bytes > _REWRITE_THRESHOLD_RATIO * estimate_size_bytes(
            self._scan(table, base)
        ):
            return self._rewritten(table, layout)
        if len(parts) > 1:
            parts = [self._write(table, self._scan(table, parts))]
        if len(patches) > 1:
            patches = [self._write(table, self._net_patch(table, patches))]
        return TableLayout([*base, *parts], patches)

    def _rewritten(self, table: Table, layout: TableLayout) -> TableLayout:
        with scratch_scope(self.spark):
            return TableLayout(
                [self._write(table, self._rows(table, layout, untouched_by))]
            )

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = f"{self.location}/{table.name}/{self.version + 1:08d}-{uuid4().hex}"
        df.write.parquet(folder)
        return folder

    def _entry(self, table: Table, layout: TableLayout) -> dict[str, Any]:
        """Build a table's commit entry. Managed paths are relative so the warehouse is movable."""
        location_prefix = f"{self.location}/"
        return {
            "columns": table.ddl,
            "key": list(table.key),
            "parts": [path.removeprefix(location_prefix) for path in layout.parts],
            "patches": [path.removeprefix(location_prefix) for path in layout.patches],
        }

    def _next_version(
        self, entries: Mapping[str, Any], baselines: Mapping[str, int]
    ) -> Warehouse:
        version = self.version + 1
        commit = {
            "tables": {**self.entries, **entries},
            "baselines": {**self.baselines, **baselines},
        }
        try:
            path = _commit_path(self.location, version)
            files.create_text_atomically(self.spark, path, json.dumps(commit, indent=1))
        except FileExistsError as error:
            latest = Warehouse.open(self.spark, self.location)
            has_conflict = any(
                latest.entries.get(name) != self.entries.get(name) for name in entries
            )
            if has_conflict or latest.version < version:
                raise ConcurrentCommitError(
                    f"another job has changed {self.location}"
                ) from error
            return latest._next_version(entries, baselines)
        return Warehouse(
            self.spark, self.location, version, commit["tables"], commit["baselines"]
        )

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(table.ddl).parquet(*paths)
        null_exprs = (
            f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in table.fields
        )
        return self.spark.range(0).selectExpr(*null_exprs).where(lit(False))

    def _rows(
        self,
        table: Table,
        layout: TableLayout,
        anti_join: Callable[..., DataFrame] = absent_from,
    ) -> DataFrame:
        parts_df = self._scan(table, layout.parts)
        if not layout.patches:
            return parts_df
        patch_df = self._net_patch(table, layout.patches)
        upserts_df = patch_df.where(f"NOT {_TOMBSTONE_COLUMN}").drop(_TOMBSTONE_COLUMN)
        return anti_join(parts_df, patch_df, table.key).unionByName(upserts_df)

    def _net_patch(self, table: Table, paths: Sequence[str]) -> DataFrame:
        ddl = f"{table.ddl}, {_TOMBSTONE_COLUMN} boolean"
        patch_dfs = [self.spark.read.schema(ddl).parquet(path) for path in paths]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        sequenced_df = union_all(
            df.withColumn("_turn", lit(i)) for i, df in enumerate(patch_dfs)
        )
        return get_last_per_key(sequenced_df, table.key, ["_turn"]).drop("_turn")


def open_tables(spark: SparkSession, location: str) -> TableSet:
    """Open the tables at ``location``, either a warehouse or a plain folder of Parquet tables."""
    warehouse = Warehouse.open(spark, location)
    return warehouse if warehouse.version else TableFolder(spark, warehouse.location)


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    cast_exprs = (
        f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
        for field in table.fields
    )
    return df.selectExpr(*cast_exprs)


def _commit_path(location: str, version: int) -> str:
    return f"{location}/_commits/{version:012d}.json"
