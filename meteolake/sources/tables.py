"""Parquet tables with atomic commits.

Plain Parquet cannot be overwritten while it is being read, and a failed overwrite loses the old rows. Instead, each
write goes to a new folder and becomes visible once a numbered commit file references it::

    <table>/data/<write id>/[<day column>=2024-03-10/]part-*.parquet
    <table>/commits/0000000007.json

Files are never modified or deleted in place, so readers get snapshot isolation and a job that fails midway leaves
the previous version intact. Each table supports a single writer at a time.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial, reduce
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteolake.operators.balance import lookup_join
from meteolake.operators.frames import collect_distinct_dates, empty_frame
from meteolake.session import run_concurrently
from meteolake.sources import files

# A merge-on-read table is compacted once it exceeds this many folders (per partition, if it is partitioned).
PARTS_BEFORE_MERGE = 16

_DATA_PREFIX = "data/"
_STREAMED_DATA_PATH = f"{_DATA_PREFIX}streamed"


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table. Version 0 represents a table that does not exist."""

    version: int = 0
    # Maps each active Parquet path to its label: the partition date or table name, if known. Folders managed by the
    # table are stored as relative paths so that the table can be moved.
    paths: dict[str, str | None] = field(default_factory=dict)
    # Progress of each job. Committed atomically with the data so that the two stay consistent.
    progress: dict = field(default_factory=dict)
    # Whether downstream tables can skip this commit: it only compacts folders or drops rows that they do not need.
    no_news: bool = False

    @property
    def as_source(self) -> dict[str, int | str]:
        """The progress a downstream table records for this snapshot. The digest detects a recreated source table."""
        digest = hashlib.sha256(json.dumps(sorted(self.paths)).encode()).hexdigest()
        return {"source_version": self.version, "source_digest": digest}


class CommitLog:
    """A versioned folder whose contents are defined by its latest commit file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether the log has at least one commit."""
        return files.exists(self.spark, self._commit_file(1))

    def commit_at(self, version: int) -> Commit:
        """Return the commit with the given version."""
        return (
            Commit(
                **json.loads(files.read_text(self.spark, self._commit_file(version)))
            )
            if version
            else Commit()
        )

    def head(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so a binary search avoids listing a long history."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.commit_at(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def superseded(self) -> list[str]:
        """List data paths that the latest commit does not reference. They can be deleted once their readers finish.

        A stream keeps writing to its folder, so files there are listed only if an earlier commit referenced them.
        """
        head = self.head()
        active = {
            _DATA_PREFIX + path.split("/")[1]
            for path in head.paths
            if path.startswith(_DATA_PREFIX)
        }
        folders = {
            _DATA_PREFIX + name
            for name in files.list_names(self.spark, self._resolve(_DATA_PREFIX))
        }
        history = map(
            self.commit_at, range(head.version if _STREAMED_DATA_PATH in folders else 0)
        )
        streamed = {
            path
            for commit in history
            for path in commit.paths
            if path.startswith(_STREAMED_DATA_PATH)
        }
        return sorted(
            map(
                self._resolve,
                (folders - active - {_STREAMED_DATA_PATH})
                | (streamed - head.paths.keys()),
            )
        )

    def note(self, progress: Mapping) -> None:
        """Commit progress without changing any data."""
        head = self.head()
        self._commit(head, head.paths, progress)

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:010}.json"

    def _new_folder(self) -> str:
        return f"{_DATA_PREFIX}{uuid.uuid4().hex}"

    def _resolve(self, path: str) -> str:
        return f"{self.path}/{path}" if path.startswith(_DATA_PREFIX) else path

    def _commit(
        self,
        parent: Commit,
        paths: dict,
        progress: Mapping | None = None,
        no_news: bool = False,
    ) -> None:
        commit = Commit(
            parent.version + 1, paths, {**parent.progress, **(progress or {})}, no_news
        )
        if not parent.version or (commit.paths, commit.progress) != (
            parent.paths,
            parent.progress,
        ):
            files.create_text_atomically(
                self.spark,
                self._commit_file(commit.version),
                json.dumps(asdict(commit)),
            )


@dataclass(frozen=True)
class DatePartitioning:
    """Partition a table into folders named `<name>=<date of column>`. The column must not be null."""

    name: str
    column: str
    # Columns by which each write sorts a partition's rows across its files. Together they should be nearly unique.
    sorted_by: tuple[str, ...] = ()

    def day(self) -> Column:
        """Return the expression for a row's partition date."""
        return F.col(self.column).cast("date")

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and shuffle each date into few tasks, splitting dates too large for one task."""
        dated_df = rows.withColumn(self.name, self.day())
        return (
            dated_df.orderBy(self.name, *self.sorted_by)
            if self.sorted_by
            else dated_df.hint("rebalance", self.name)
        )


@dataclass(frozen=True)
class PendingChanges:
    """Source table rows that a downstream table has not processed yet."""

    rows: DataFrame
    # Whether `rows` is a full snapshot, in which case the downstream table needs a full refresh.
    whole: bool
    # The progress that the downstream table commits along with its update.
    progress: dict


class Table(CommitLog):
    """A persisted table with a fixed schema. It reads as empty until its first write creates it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: DatePartitioning | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.layout = layout

    def start_from(self, source: str) -> Self:
        """Initialise a new table as a shallow clone of the Parquet data at `source`, if it exists.

        No data is copied: the table references the source without modifying it, and the source must not change.
        """
        if files.exists(self.spark, source):
            self._commit(Commit(), {files.qualify_path(self.spark, source): None})
        return self

    def read(self, snapshot: Commit | None = None) -> DataFrame:
        """Read the given snapshot, or the latest one by default."""
        return self._scan((snapshot or self.head()).paths)

    def find(self) -> DataFrame | None:
        """Read the latest snapshot, or return None if the table does not exist."""
        head = self.head()
        return self.read(head) if head.version else None

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return sorted(
            {date.fromisoformat(label) for label in self.head().paths.values() if label}
        )

    def read_days(self, days: Collection[date], adopted: bool = True) -> DataFrame:
        """Read the given dates without listing other partitions. If `adopted`, also scan all external data."""
        return self._scan_days(set(days).__contains__, adopted).filter(
            self.layout.day().isin(list(days))
        )

    def read_from(self, start_date: date) -> DataFrame:
        """Read the rows dated on or after `start_date`."""
        return self._scan_days(lambda day: day >= start_date).filter(
            self.layout.day() >= start_date
        )

    def read_adopted(self) -> DataFrame | None:
        """Read the external data registered by `start_from`, or return None if the table references none."""
        paths = [
            path for path in self.head().paths if not path.startswith(_DATA_PREFIX)
        ]
        return self._scan(paths) if paths else None

    def read_appended(self, since: Commit, until: Commit) -> DataFrame | None:
        """Return the rows appended between two commits, or None if they cannot be separated from rewritten rows."""
        if since.paths.keys() <= until.paths.keys():
            return self._scan(until.paths.keys() - since.paths.keys())
        added = []
        for before, after in pairwise(
            map(self.commit_at, range(since.version, until.version + 1))
        ):
            if not after.no_news:
                if not before.paths.keys() <= after.paths.keys():
                    return None
                added += after.paths.keys() - before.paths.keys()
        return (
            self._scan(added)
            if all(files.exists(self.spark, self._resolve(path)) for path in added)
            else None
        )

    def state_seen_by(self, downstream: CommitLog) -> Commit | None:
        """Return the last commit that `downstream` processed, or None if it is not in this table's history."""
        progress = downstream.head().progress
        last_processed = self.commit_at(
            min(progress.get("source_version", 0), self.head().version)
        )
        return (
            last_processed
            if last_processed.as_source.items() <= progress.items()
            else None
        )

    def news_for(self, downstream: CommitLog) -> PendingChanges | None:
        """Return the changes that `downstream` has not processed yet, or None if it is up to date."""
        head = self.head()
        last_processed = self.state_seen_by(downstream)
        if last_processed and last_processed.paths == head.paths:
            return None
        appended_df = (
            self.read_appended(last_processed, head) if last_processed else None
        )
        full_refresh = appended_df is None
        return PendingChanges(
            self.read(head) if full_refresh else appended_df,
            full_refresh,
            head.as_source,
        )

    def append(self, rows: DataFrame, progress: Mapping | None = None) -> DataFrame:
        """Append rows without rewriting existing data, and return a DataFrame over the new files."""
        return self.prepare_append(rows, progress)()

    def prepare_append(
        self, rows: DataFrame, progress: Mapping | None = None
    ) -> Callable[[], DataFrame]:
        """Stage rows without making them visible to readers, and return a function that commits the append."""
        head = self.head()
        new_paths = self._write(rows)
        if not self.layout and self._scan(new_paths).isEmpty():
            new_paths = {}

        def commit() -> DataFrame:
            self._commit(head, head.paths | new_paths, progress)
            return self._scan(new_paths)

        return commit

    @property
    def stream_folder(self) -> str:
        """The folder where a stream can write Parquet files for `append_streamed`."""
        return self._resolve(_STREAMED_DATA_PATH)

    def append_streamed(self, file_names: Collection[str], progress: Mapping) -> None:
        """Commit existing files in `stream_folder` to the table without rewriting them."""
        head = self.head()
        self._commit(
            head,
            head.paths | {f"{_STREAMED_DATA_PATH}/{name}": None for name in file_names},
            progress,
        )

    def append_unseen(self, rows: DataFrame, key: str) -> DataFrame:
        """Append only the rows whose key is not already in the table, making the append idempotent."""
        if not self.head().paths:
            return self.append(rows)
        existing_df = (
            self.read_days(collect_distinct_dates(rows, self.layout.column))
            if self.layout
            else self.read()
        )
        return self.append(
            lookup_join(rows, existing_df.select(key).distinct(), [key], "left_anti")
        )

    def replace(self, rows: DataFrame, progress: Mapping | None = None) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from it, and return a DataFrame over the new files."""
        head = self.head()
        new_paths = self._write(rows)
        self._commit(head, new_paths, progress)
        return self._scan(new_paths)

    def thin(self, retained_rows: DataFrame, progress: Mapping | None = None) -> None:
        """Retain only a subset of the existing rows. Unlike `replace`, this does not force a downstream refresh."""
        self._commit(self.head(), self._write(retained_rows), progress, no_news=True)

    def replace_days(
        self, rows: DataFrame, days: Collection[date], progress: Mapping | None = None
    ) -> None:
        """Overwrite the given date partitions with `rows`."""
        head = self.head()
        if None in head.paths.values():
            raise ValueError(f"{self.path} holds files that are not laid out by day")
        labels = set(map(date.isoformat, days))
        retained_paths = {
            path: label for path, label in head.paths.items() if label not in labels
        }
        self._commit(head, retained_paths | self._write(rows), progress)

    def merge_folders(self, more_than: int = 1) -> None:
        """Compact each partition whose folder count exceeds `more_than`. External data is never rewritten."""
        head = self.head()
        managed_paths = {
            path: label
            for path, label in head.paths.items()
            if path.startswith(_DATA_PREFIX)
        }
        folder_counts = Counter(managed_paths.values())
        if paths_to_compact := {
            path
            for path, label in managed_paths.items()
            if folder_counts[label] > more_than
        }:
            retained_paths = {
                path: label
                for path, label in head.paths.items()
                if path not in paths_to_compact
            }
            self._commit(
                head,
                retained_paths
                | self._write(self._merged(self._scan(paths_to_compact))),
                no_news=True,
            )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _scan(self, paths: Collection[str]) -> DataFrame:
        # An external source may have its own partition folders, which Spark cannot read together with other paths.
        managed_paths = [path for path in paths if path.startswith(_DATA_PREFIX)]
        path_groups = filter(
            None,
            [
                managed_paths,
                *([path] for path in paths if not path.startswith(_DATA_PREFIX)),
            ],
        )
        scans = [
            self.spark.read.schema(self.schema).parquet(*map(self._resolve, group))
            for group in path_groups
        ]
        if not scans:
            return empty_frame(self.spark, self.schema)
        return reduce(
            DataFrame.union, [scan.select(self.schema.names) for scan in scans]
        )

    def _scan_days(
        self, wanted: Callable[[date], bool], adopted: bool = True
    ) -> DataFrame:
        path_dates = self.head().paths.items()
        return self._scan(
            [
                path
                for path, day in path_dates
                if (wanted(date.fromisoformat(day)) if day else adopted)
            ]
        )

    def _write(self, rows: DataFrame) -> dict[str, str | None]:
        folder = self._new_folder()
        rows = rows.select(self.schema.names)
        if rows.schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"{self.path} holds {self.schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        if not self.layout:
            rows.write.parquet(self._resolve(folder))
            return {folder: None}
        self.layout.arrange(rows).write.partitionBy(self.layout.name).parquet(
            self._resolve(folder)
        )
        partition_folders = files.list_names(self.spark, self._resolve(folder))
        return {
            f"{folder}/{name}": name.partition("=")[2] for name in partition_folders
        }


class MergeOnReadTable(Table):
    """A table that stores updates as appends, so write cost scales with the update rather than the table.

    `merge` reduces the rows of any number of updates to one row per key. It is applied on read and persisted by
    periodic compaction. All rows for a key must be in the same date partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        layout: DatePartitioning | None = None,
    ):
        super().__init__(spark, path, schema, layout)
        self.merge = merge

    def add(self, change: DataFrame, progress: Mapping | None = None) -> None:
        """Append an update, which must have one row per key, and compact the table if needed."""
        self.append(change, progress)
        self.merge_folders(more_than=PARTS_BEFORE_MERGE)

    def read_parts(self) -> DataFrame:
        """Read the stored rows without merging them."""
        return super().read()

    def read(self, snapshot: Commit | None = None) -> DataFrame:
        """Read the table, merged to one row per key."""
        commit = snapshot or self.head()
        needs_merge = len(set(commit.paths.values())) < len(commit.paths)
        return self.merge(super().read(commit)) if needs_merge else super().read(commit)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows)


class AtomicTableSet(CommitLog):
    """A set of named tables that is replaced atomically, so readers never see a mix of versions."""

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write and commit a new version of the set, and return DataFrames over the new files."""
        head, folder = self.head(), self._new_folder()
        paths = {name: self._resolve(f"{folder}/{name}") for name in tables}
        run_concurrently(
            self.spark,
            [partial(tables[name].write.parquet, path) for name, path in paths.items()],
        )
        self._commit(head, {f"{folder}/{name}": name for name in tables})
        return {
            name: self.spark.read.schema(tables[name].schema).parquet(path)
            for name, path in paths.items()
        }

    def read(self) -> dict[str, DataFrame]:
        """Return the tables in the latest version, keyed by name."""
        return {
            name: self.spark.read.parquet(self._resolve(path))
            for path, name in self.head().paths.items()
        }
