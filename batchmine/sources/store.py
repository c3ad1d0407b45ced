"""A transactional store of Parquet tables that are updated together, one batch at a time.

Each batch writes new directories and never modifies existing ones. It becomes visible once a small
commit file is published, listing every table's directories and the batch ids applied so far. Commits
are therefore atomic, an interrupted write leaves the last commit intact, and replaying a batch is
idempotent. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from batchmine.plans.lineage import MeasuredFrame, snapshot
from batchmine.plans.lookups import fits_broadcast, lookup
from batchmine.plans.small import local_table
from batchmine.sources.filesystem import HadoopFileSystem
from batchmine.sources.key_ranges import (
    KeyRange,
    prune_files_by_key,
    compute_key_ranges,
)

# Number of same-generation directories that are compacted into one of the next generation. After n
# batches, a table has O(log n) directories and each row has been rewritten O(log n) times.
FOLDERS_PER_COMPACTION = 8
# A point lookup reads about this many rows per directory, regardless of table size.
ROWS_PER_SORTED_FILE = 1 << 20

_SMALL_BATCH_RATIO = 4


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    ``merge`` reduces rows to one per key and defines the upsert semantics, for example summing
    counts or keeping the latest version. It must be commutative and associative.
    A table without it keeps every appended row. ``lookup_key`` lists the columns that
    ``Store.history`` uses to find the existing rows affected by a batch. If it is set, the table's
    files are sorted by these columns, the first of which must be an integer or a date.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    lookup_key: Sequence[str] = ()


class Store:
    """The tables under one root directory, as of their latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._seen = (
            0,
            json.dumps({"version": 0, "deliveries": [], "tables": {}, "notes": {}}),
        )

    @property
    def version(self) -> int:
        """The number of commits so far: one per batch and one per call to ``compact``."""
        return self._latest_commit()["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata that batches have committed along with the tables."""
        return self._latest_commit()["notes"]

    def check_settings(self, **settings: Any) -> None:
        """Raise if the tables were built with different settings, to avoid mixing incompatible results."""
        stored_settings = self.notes.get("settings", settings)
        if stored_settings != settings:
            raise ValueError(
                f"The store at {self.path} was built with {stored_settings}, not {settings}"
            )

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.read_together(table)[0]

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read a consistent snapshot of several tables as of the latest commit."""
        folders = self._latest_commit()["tables"]

        def read_table(table: Table) -> DataFrame:
            df = self._scan(
                table, [folder["path"] for folder in folders.get(table.name, [])]
            )
            return table.merge(df) if len(folders.get(table.name, [])) > 1 else df

        return [read_table(table) for table in tables]

    def history(self, table: Table, batch: MeasuredFrame) -> DataFrame:
        """Return a superset of the unmerged stored rows that match ``batch`` on ``lookup_key``.

        Only files whose key range contains a batch key are read, so one late row costs at most one
        file per directory. If the batch is small relative to those files, a semi join drops unmatched
        rows before any shuffle; for a large batch the join would cost as much as it saves.
        """
        keys = batch.select(*table.lookup_key)
        leading_field = keys.rows.schema[0]
        file_ranges = [
            KeyRange(f"{folder['path']}/{name}", *stats)
            for folder in self._latest_commit()["tables"].get(table.name, [])
            for name, *stats in folder.get("files", [("", folder["rows"])])
        ]
        files = prune_files_by_key(file_ranges, keys.rows, leading_field.name)
        min_key, max_key = (
            lit(batch.metrics[bound]).cast(leading_field.dataType)
            for bound in ("first", "last")
        )
        df = self._scan(table, [file.path for file in files]).where(
            col(leading_field.name).between(min_key, max_key)
        )
        is_small_batch = fits_broadcast(keys) and keys.count * _SMALL_BATCH_RATIO < sum(
            file.rows for file in files
        )
        return lookup(df, keys, table.lookup_key, "left_semi") if is_small_batch else df

    def apply(
        self, batch_id: int | str, update: Callable[[Transaction], object]
    ) -> bool:
        """Run ``update`` in a transaction and commit it, unless ``batch_id`` has already been applied.

        Return whether the batch was new.
        """
        commit = self._latest_commit()
        if any(
            type(start_id) is type(batch_id) and start_id <= batch_id <= end_id
            for start_id, end_id in commit["deliveries"]
        ):
            return False
        update(Transaction(self, commit["tables"], commit["notes"]))

        # Merge consecutive batch ids into one range so that a stream's commit files do not keep growing.
        id_ranges = commit["deliveries"]
        start_id = (
            id_ranges.pop()[0]
            if id_ranges
            and isinstance(batch_id, int)
            and id_ranges[-1][1] == batch_id - 1
            else batch_id
        )
        id_ranges.append([start_id, batch_id])
        self._publish(commit)
        return True

    def compact(self, *tables: Table) -> None:
        """Compact each table into one directory of merged rows that any Parquet reader can use directly."""
        commit = self._latest_commit()
        txn = Transaction(self, commit["tables"], commit["notes"])
        for table, df in zip(tables, self.read_together(*tables)):
            max_generation = max(
                (folder["generation"] for folder in txn.folders.pop(table.name, [])),
                default=0,
            )
            txn._write(table, df, max_generation + 1)
        self._publish(commit)

    def unlisted_folders(self, *tables: Table) -> list[str]:
        """List table directories not referenced by the latest commit. Delete them only when no reader or writer is active."""
        commit = self._latest_commit()
        referenced_paths = {
            folder["path"]
            for folders in commit["tables"].values()
            for folder in folders
        }
        paths = (
            f"{table.name}/{name}"
            for table in tables
            for name in self._files.names(f"{self.path}/{table.name}")
        )
        return sorted(
            f"{self.path}/{path}" for path in paths if path not in referenced_paths
        )

    def _publish(self, commit: dict[str, Any]) -> None:
        commit["version"] += 1
        self._files.publish(self._commit_path(commit["version"]), json.dumps(commit))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _latest_commit(self) -> dict[str, Any]:
        """Load the latest commit. Versions are contiguous, so exponential search finds it without a directory listing."""
        (cached_version, commit_json), step = self._seen, 1
        version = cached_version
        while self._files.exists(self._commit_path(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            version += step * self._files.exists(self._commit_path(version + step))
        if version != cached_version:
            commit_json = self._files.read(self._commit_path(version))
            self._seen = version, commit_json
        return json.loads(commit_json)

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return local_table(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.path}/{path}" for path in paths)
        )


@dataclass
class Transaction:
    """The changes one batch makes to a store. They are not visible to readers until committed."""

    store: Store
    folders: dict[str, list[dict]]
    notes: dict[str, Any]

    def require_settings(self, **settings: Any) -> None:
        """Record the settings that the tables depend on, raising if they differ from the stored ones."""
        self.store.check_settings(**settings)
        self.notes["settings"] = settings

    def add(self, table: Table, rows: DataFrame) -> MeasuredFrame:
        """Upsert rows, at most one per key, or append them if the table has no merge function.

        Only the new rows are written; they are merged with existing rows on read or during compaction.
        """
        self._compact(table)
        return self._write(table, rows, generation=0)

    def replace(self, table: Table, rows: DataFrame) -> MeasuredFrame:
        """Overwrite a table with ``rows``."""
        self.folders[table.name] = []
        return self._write(table, rows, generation=0)

    def _write(self, table: Table, rows: DataFrame, generation: int) -> MeasuredFrame:
        path = f"{table.name}/{uuid.uuid4().hex}"
        columns = (
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        )
        rows = rows.select(*columns)
        output_path = f"{self.store.path}/{path}"
        key_cols = table.lookup_key
        if key_cols:
            key_bounds = {
                "first": F.min(key_cols[0]).cast("string"),
                "last": F.max(key_cols[0]).cast("string"),
            }
            written = snapshot(
                rows.orderBy(*key_cols), output_path, ROWS_PER_SORTED_FILE, **key_bounds
            )
        else:
            written = snapshot(rows, output_path)
        if written.count:
            folder = {"path": path, "generation": generation, "rows": written.count}
            file_stats = (
                {"files": compute_key_ranges(written.rows, key_cols[0])}
                if key_cols
                else {}
            )
            self.folders.setdefault(table.name, []).append(folder | file_stats)
        return written

    def _compact(self, table: Table) -> None:
        folders = self.folders.get(table.name, [])
        while len(folders) >= FOLDERS_PER_COMPACTION:
            candidates = folders[-FOLDERS_PER_COMPACTION:]
            generation = candidates[0]["generation"]
            if candidates[-1]["generation"] != generation:
                return
            del folders[-FOLDERS_PER_COMPACTION:]
            self._write(
                table,
                table.merge(
                    self.store._scan(table, [folder["path"] for folder in candidates])
                ),
                generation + 1,
            )
