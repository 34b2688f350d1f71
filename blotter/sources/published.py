"""Versioned outputs with atomic commits.

Overwriting a directory in place deletes the old data before the new data is durable, and a job
cannot overwrite its own input. Each write therefore goes to a new numbered subdirectory and becomes
visible only once a commit log entry lists it as live. This module never deletes data; `obsolete`
lists what can be cleaned up. Concurrent writers to the same output are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.skew import semi_join
from blotter.runtime import (
    PARQUET_CODEC,
    Measured,
    checkpoint_with_metrics,
    get_part_bytes,
    measure_size_bytes,
    union_all,
)
from blotter.sources import key_ranges
from blotter.sources.files import Folder

FULL, APPEND, PATCH = "full", "append", "patch"
MAX_PATCHES = 16

# A stream replays only its last micro-batch, so only recent labels are retained.
_MAX_RECENT_LABELS = 100
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-(?:full|append|patch)-[\w.]*-[0-9a-f]+")


class NothingPublishedError(FileNotFoundError):
    """An output was read before its first version was published."""


@dataclass(frozen=True, order=True)
class Version:
    """A single write that supersedes any earlier versions numbered `since` or higher.

    The `label` is an idempotency key that lets a stream detect a batch it has already written.
    """

    number: int
    kind: str
    label: str
    path: str
    since: int
    has_ranges: bool = False


class Output:
    """A versioned output directory in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._known_number = 0

    def live_versions(self, staged: Version | None = None) -> list[Version]:
        """Return the live versions, oldest first, treating `staged` as published if given."""
        live = [
            Version(**fields | {"path": f"{self.path}/{fields['path']}"})
            for fields in self._last_entry()["live"]
        ]
        if staged:
            live = [
                *(version for version in live if version.number < staged.since),
                staged,
            ]
        if not live:
            raise NothingPublishedError(f"nothing has been published in {self.path}")
        return live

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.next_number() > 1

    def has_label(self, label: str) -> bool:
        """Return whether a version with this label was published recently."""
        return label in self._last_entry()["labels"]

    def obsolete(self) -> list[str]:
        """List superseded and orphaned version paths, which can be deleted once no job reads them."""
        live = self.live_versions()
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.find("v*"))
        )
        candidates = {
            f"{self.path}/{m[0]}" for m in matches if int(m[1]) <= live[-1].number
        }
        return sorted(candidates - {version.path for version in live})

    def next_number(self) -> int:
        """Return the next version number.

        Log entries are contiguous, so an exponential search finds it without a directory listing.
        """
        step = 1
        while step:
            if self._folder.has(_log_entry_path(self._known_number + step)):
                self._known_number, step = self._known_number + step, 2 * step
            else:
                step //= 2
        return self._known_number + 1

    def stage(
        self, write: Callable[[str], None], kind: str = FULL, label: str = ""
    ) -> Version:
        """Call `write` with the path of a new version, which readers ignore until `publish`."""
        number = self.next_number()
        name = f"v{number:06d}-{kind}-{label}-{uuid.uuid4().hex[:8]}"
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '.': {label!r}"
            )
        version = Version(
            number, kind, label, f"{self.path}/{name}", 1 if kind == FULL else number
        )
        write(version.path)
        return version

    def publish(self, version: Version) -> Version:
        """Commit a staged version, making it visible to readers."""
        if version.number != self.next_number():
            raise RuntimeError(
                f"{self.path} changed while {version.path} was being written"
            )
        live = [
            asdict(v) | {"path": _version_name(v)} for v in self.live_versions(version)
        ]
        labels = [*filter(None, [*self._last_entry()["labels"], version.label])]
        entry = {"live": live, "labels": labels[-_MAX_RECENT_LABELS:]}
        self._folder.write_text(_log_entry_path(version.number), json.dumps(entry))
        return version

    def _last_entry(self) -> dict:
        if not self.exists():
            return {"live": [], "labels": []}
        return json.loads(self._folder.read_text(_log_entry_path(self._known_number)))


class Table(Output):
    """A Parquet output that supports overwrites, appends and, given a `key`, patches.

    A patch upserts or deletes by key, replacing all rows of each key it contains. Once
    `MAX_PATCHES` changes have accumulated, the next is compacted with recent versions of similar
    size (size-tiered compaction), so a row is rewritten only when its version doubles in size.
    Unless `for_lookups` is false, large changes and compactions are range-partitioned by `order`,
    which defaults to the first key column. If `partitions` maps column names to SQL expressions,
    full versions are partitioned into directories by those columns instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        order: str | None = None,
        partitions: Mapping[str, str] | None = None,
        for_lookups: bool = True,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self._partitions = {
            name: F.expr(expr) for name, expr in (partitions or {}).items()
        }
        self._order = (
            None if partitions or not for_lookups else order or next(iter(key), None)
        )
        self._schemas: dict[str, StructType] = {}

    def read(
        self, where: Column | None = None, staged: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, treating `staged` as published if given.

        Later writes do not affect the result. `where` may also filter on partition columns.
        """
        rows = self._combined(self.live_versions(staged))
        return (rows if where is None else rows.filter(where)).drop(*self._partitions)

    def read_near(self, values: DataFrame) -> DataFrame:
        """Read appended rows from the files whose `order` column may contain any of `values`."""
        return self._stack(self.live_versions(), values).drop("_version")

    def read_keys(self, keys: DataFrame | Measured) -> DataFrame:
        """Read the current rows for `keys`, skipping files that cannot contain them."""
        live = self.live_versions()
        if isinstance(keys, DataFrame):
            keys = checkpoint_with_metrics(keys)
        matched = semi_join(self._stack(live, keys.rows), keys, self.key).drop(
            *self._partitions
        )
        if len(live) == 1:
            return matched.drop("_version")
        return self._newest(matched).filter("_deleted IS NOT TRUE").drop("_deleted")

    def read_version(self, version: Version) -> DataFrame:
        """Read the rows of a single version, whether staged or published."""
        return self._scan(version).drop(*self._partitions)

    def replace(self, rows: DataFrame, label: str = "") -> Version:
        """Overwrite the table with `rows`."""
        return self.publish(self.stage_rows(rows, FULL, label))

    def append(self, rows: DataFrame, label: str = "") -> Version:
        """Append `rows` to the table."""
        if self.key:
            raise ValueError("a table with a key is patched, not appended to")
        return self.publish(self.folded(self.stage_rows(rows, APPEND, label)))

    def patch(
        self, rows: DataFrame, deleted: DataFrame | None = None, label: str = ""
    ) -> Version:
        """Upsert `rows`, removing all existing rows whose key is in `rows` or `deleted`."""
        return self.publish(self.folded(self.stage_patch(rows, deleted, label)))

    def stage_rows(
        self,
        rows: DataFrame,
        kind: str = FULL,
        label: str = "",
        observe: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> Version:
        """Write `rows` without publishing them. `observe` is applied after any shuffle."""
        rows = rows.withColumns(self._partitions)
        partition_cols = list(self._partitions) if kind == FULL else []

        def write(path: str) -> None:
            output_df = (
                rows.hint("rebalance", *partition_cols) if partition_cols else rows
            )
            observe(output_df).write.partitionBy(*partition_cols).parquet(
                path, compression=PARQUET_CODEC
            )
            if partition_cols and not Folder(self.spark, path).find("*=*"):
                # An empty partitioned write creates no files, so add one to preserve the schema.
                rows.limit(0).write.mode("append").parquet(path)

        version = self.stage(write, kind, label)
        self._schemas[version.path] = rows.schema
        return version

    def stage_patch(
        self, rows: DataFrame, deleted: DataFrame | None = None, label: str = ""
    ) -> Version:
        """Stage the upserts and tombstones that `patch` would publish."""
        if not self.key:
            raise ValueError("only a table with a key can be patched")
        if not self.exists():
            return self.stage_rows(rows, FULL, label)
        changes = rows.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            changes = union_all(
                [changes, deleted.select(*self.key, F.lit(True).alias("_deleted"))]
            )
        return self.stage_rows(changes, PATCH, label)

    def folded(self, change: Version, is_in_ranges: bool = False) -> Version:
        """Return the version to publish for a staged change, compacted or range-partitioned as needed.

        A change that is already range-partitioned (`is_in_ranges`) is rewritten only for compaction.
        """
        *older, _ = self.live_versions(change)
        to_compact = [change]
        size = self._folder.size(_version_name(change))
        needs_compaction = len(older) > MAX_PATCHES
        while needs_compaction and older:
            older_size = self._folder.size(_version_name(older[-1]))
            if len(older) <= MAX_PATCHES and older_size > 2 * size:
                break
            to_compact = [older.pop(), *to_compact]
            size = size + older_size

        needs_ranges = self._order and size > get_part_bytes(self.spark)
        if needs_ranges and is_in_ranges and len(to_compact) == 1:
            key_ranges.note_ranges(self.spark, self._order, change.path)
            change = replace(change, has_ranges=True)
        elif needs_ranges:
            n_files = key_ranges.estimate_range_count(
                self.spark, measure_size_bytes(self._stack(to_compact))
            )
            write = partial(
                key_ranges.write_ranges,
                self._combined(to_compact),
                self._order,
                n_files,
            )
            change = replace(
                self.stage(write, to_compact[0].kind, change.label), has_ranges=True
            )
        elif len(to_compact) > 1:
            rows = self._combined(to_compact).hint("rebalance")
            change = self.stage_rows(rows, to_compact[0].kind, change.label)
        return replace(change, since=to_compact[0].since)

    def _scan(self, version: Version, files: Sequence[str] | None = None) -> DataFrame:
        if version.path not in self._schemas:
            self._schemas[version.path] = self.spark.read.parquet(version.path).schema
        reader = self.spark.read.schema(self._schemas[version.path])
        return reader.parquet(*([version.path] if files is None else files))

    def _stack(
        self, versions: Sequence[Version], near: DataFrame | None = None
    ) -> DataFrame:
        indexed_paths = [version.path for version in versions if version.has_ranges]
        files = {}
        if indexed_paths and near is not None:
            files = key_ranges.find_files_for_keys(
                near.select(self._order), indexed_paths
            )
        return union_all(
            self._scan(version, files.get(version.path)).withColumn(
                "_version", F.lit(version.number)
            )
            for version in versions
        )

    def _combined(self, versions: Sequence[Version]) -> DataFrame:
        """Merge consecutive versions. If they are all patches, the result is also a patch."""
        base_dfs = [
            self._scan(version) for version in versions if version.kind != PATCH
        ]
        patches = versions[len(base_dfs) :]
        if not patches:
            return union_all(base_dfs)
        changes = self._stack(patches)
        latest_changes = (
            self._newest(changes) if len(patches) > 1 else changes.drop("_version")
        )
        if not base_dfs:
            return latest_changes
        unchanged = union_all(base_dfs).join(
            changes.select(self.key), self.key, "left_anti"
        )
        return union_all(
            [latest_changes.filter("NOT _deleted").drop("_deleted"), unchanged]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_version = F.max("_version").over(Window.partitionBy(self.key))
        latest_rows = df.withColumn("_newest", latest_version).filter(
            "_version = _newest"
        )
        return latest_rows.drop("_version", "_newest")


def _log_entry_path(number: int) -> str:
    return f"_log/{number:06d}.json"


def _version_name(version: Version) -> str:
    return version.path.rpartition("/")[2]
