"""Versioned Parquet tables with atomic commits.

Each commit is staged in a hidden directory and renamed into the table, so readers never see partial
data, a failed job leaves the table unchanged, and nothing is ever overwritten:

    <table>/whole/<version>_<label>/    a full snapshot of the table at that version
    <table>/added/<version>_<label>/    the rows written by one append or upsert

Upserts are merge-on-read: they write only their own rows, and reads filter out the superseded ones.
The label identifies the unit of work, such as a snapshot or a micro-batch, and makes retries idempotent.
A table supports one writer at a time; a write fails without publishing if another commits first.

Tables that receive many small upserts can be partitioned by id range within each commit. Spark then
prunes the partitions that a batch does not touch.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bestiary.functions.quoting import type_sql
from bestiary.model import DELETE, PREIMAGE
from bestiary.operators.evolution import (
    conform_to_schema,
    covering,
    extended,
    apply_declared_types,
)
from bestiary.sources.filesystem import Folder

WHOLE, ADDED = "whole", "added"

# Compact once there are this many commits after the base commit and they reach this fraction of its size.
COMPACT_AFTER_WRITES = 16
COMPACTION_THRESHOLD_RATIO = 0.25

# Ranges of 2 ** ID_RANGE_BITS consecutive ids are assigned round-robin to ID_PARTITIONS partitions.
ID_RANGE_BITS = 16
ID_PARTITIONS = 1024

_METADATA_FILE = "_table.json"
_WRITTEN_IN, _ID_RANGE = _HIDDEN = "_table_version", "_id_range"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9-]*")


class Commit(NamedTuple):
    """A completed write. Commits sort in the order in which they took effect."""

    version: int
    kind: str
    label: str

    @property
    def path(self) -> str:
        if not _LABEL_PATTERN.fullmatch(self.label):
            raise ValueError(
                f"a label may hold only letters, digits and hyphens: {self.label!r}"
            )
        return f"{self.kind}/{self.version:010d}_{self.label}"


class _TableMetadata(NamedTuple):
    file_schema: StructType
    table_schema: StructType
    keys: list[str]


class Table:
    """A table at a path, created as version 0 by the first write. `by_id_range` is permanent once used in an upsert."""

    def __init__(self, spark: SparkSession, path: str, *, by_id_range: bool = False):
        self.spark = spark
        self._by_id_range = by_id_range
        self.folder = Folder(spark, path)
        self._kinds = {kind: self.folder / kind for kind in (ADDED, WHOLE)}
        self._descriptions: dict[Commit, _TableMetadata] = {}

    def writes(self) -> list[Commit]:
        """Return all commits, oldest first."""
        entries = (
            (kind, name.partition("_"))
            for kind, folder in self._kinds.items()
            for name in folder.names()
        )
        return sorted(
            Commit(int(version), kind, label)
            for kind, (version, _, label) in entries
            if version.isdecimal()
        )

    def exists(self) -> bool:
        return bool(self.writes())

    def next_version(self) -> int:
        commits = self.writes()
        return commits[-1].version + 1 if commits else 0

    def find(self, label: str) -> Commit | None:
        """Return the commit with this label, or None if the label is empty or has not been committed."""
        return (
            next((commit for commit in self.writes() if commit.label == label), None)
            if label
            else None
        )

    def schema(self) -> StructType:
        """Return the schema as of the latest commit, excluding internal columns."""
        schema = self._describe(self._in_effect()[-1]).table_schema
        return StructType([field for field in schema if field.name not in _HIDDEN])

    def read(
        self,
        version: int | None = None,
        *,
        tombstones: bool = False,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of `version` (the latest by default), using that version's schema.

        If upserted rows have a `_change_type`, preimages are always excluded and a delete acts as a
        tombstone, which hides its key and is itself returned only when `tombstones` is set.
        With `near`, partitions that cannot contain its ids are pruned; the result may still include other ids.
        """
        commits = self._in_effect(version)
        return self._current(commits, tombstones, self._partitions(commits, near)).drop(
            *_HIDDEN
        )

    def read_or(
        self,
        like: DataFrame,
        *,
        tombstones: bool = False,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame with the schema of `like` if the table does not exist."""
        return (
            self.read(tombstones=tombstones, near=near)
            if self.exists()
            else like.limit(0)
        )

    def recent_rows(self, near: DataFrame | None = None) -> DataFrame:
        """Scan the current rows and those superseded since the last compaction, without deduplicating.

        Intended for jobs that already group by key and can select the latest row themselves.
        """
        return self.rows_of(self._in_effect(), near)

    def rows_of(
        self, commits: Sequence[Commit], near: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows written by the given commits, including any that were later superseded."""
        rows = self._scan(commits, self._describe(commits[-1]).table_schema)
        return rows.where(self._partitions(commits, near)).drop(*_HIDDEN)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream all existing and future appended or upserted rows, using the current schema."""
        reader = self.spark.readStream.schema(self.schema()).options(
            **get_file_stream_options(files_per_batch)
        )
        return reader.parquet(f"{self.folder.path}/{ADDED}/*", recursiveFileLookup=True)

    def require_absent(self) -> None:
        """Raise `FileExistsError` if the path contains a table or any other data."""
        if any(not name.startswith("_") for name in self.folder.names()):
            raise FileExistsError(f"{self.folder.path} exists already")

    def create(self, rows: DataFrame) -> Commit:
        """Create a new table. Fail without writing anything if the path already contains data."""
        self.require_absent()
        return self.replace(rows)

    def replace(
        self, rows: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> Commit:
        """Replace all rows and the schema. `rows` may be derived from this table."""
        return self.find(label) or self._write_whole(
            rows, Commit(self.next_version(), WHOLE, label), [], partition_by
        )

    def append(
        self, rows: DataFrame, label: str = "", *, retype: bool = False
    ) -> Commit:
        """Append rows, widening the schema as needed. With `retype`, the incoming types also apply to existing rows."""
        return (
            self.find(label)
            or self.add_series(rows, F.lit(0), [label], retype=retype)[0]
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str], label: str = "") -> Commit:
        """Upsert rows, replacing all existing rows with the same keys. Keys must not be null."""
        return self.find(label) or self.add_series(rows, F.lit(0), [label], keys)[0]

    def add_series(
        self,
        rows: DataFrame,
        place: Column,
        labels: Sequence[str],
        keys: Sequence[str] = (),
        *,
        retype: bool = False,
    ) -> list[Commit]:
        """Commit several appends, or upserts by `keys`, from one job. `place` is each row's index into `labels`."""
        prior_commits = self.writes()
        first_version = prior_commits[-1].version + 1 if prior_commits else 0
        commits = [
            Commit(first_version + index, ADDED, label)
            for index, label in enumerate(labels)
        ]
        targets = [self.folder / commit.path for commit in commits]
        if keys:
            rows = rows.withColumn(_WRITTEN_IN, (place + first_version).cast("long"))
        rows, partition_by = self._laid_out(rows, prior_commits) if keys else (rows, [])
        schema = rows.schema
        if prior_commits:
            prior_schema = self._describe(prior_commits[-1]).table_schema
            schema = (
                apply_declared_types(extended(prior_schema, schema), schema)
                if retype
                else covering(prior_schema, schema)
            )

        staging_dir = self.folder.pending()
        if len(commits) == 1:
            rows.write.partitionBy(*partition_by).parquet(staging_dir.path)
        else:
            rows.withColumn("_place", place).write.partitionBy(
                "_place", *partition_by
            ).parquet(staging_dir.path)
        self._require_unchanged(prior_commits)
        for index, (commit, target) in enumerate(zip(commits, targets)):
            commit_dir = (
                staging_dir if len(commits) == 1 else staging_dir / f"_place={index}"
            )
            self._publish(
                commit_dir,
                target,
                commit,
                _TableMetadata(rows.schema, schema, list(keys)),
            )
        if keys and self._compaction_pays():
            self.compact()
        return commits

    def compact(self) -> None:
        """Compact the active commits into a new full snapshot without changing the table's rows or version.

        Upserted rows are clustered by their first key, so that a filter on it can skip row groups.
        """
        commits = self._in_effect()
        if len(commits) > 1:
            keys = self._describe(commits[-1]).keys
            rows, partition_by = self._laid_out(
                self._current(commits, True, F.lit(True)), commits
            )
            rows = rows if partition_by else rows.hint("rebalance", *keys[:1])
            rows = rows.sortWithinPartitions(*partition_by, keys[0]) if keys else rows
            self._write_whole(
                rows, Commit(commits[-1].version, WHOLE, ""), keys, partition_by
            )

    def _has_id_ranges(self, commits: Sequence[Commit]) -> bool:
        return (
            bool(commits)
            and _ID_RANGE in self._describe(commits[-1]).table_schema.names
        )

    def _laid_out(
        self, rows: DataFrame, prior_commits: Sequence[Commit]
    ) -> tuple[DataFrame, list[str]]:
        """Apply id range partitioning if enabled, and return the rows to write and their partition columns."""
        if self._by_id_range or self._has_id_ranges(prior_commits):
            return rows.withColumn(_ID_RANGE, _id_range()).hint(
                "rebalance", _ID_RANGE
            ), [_ID_RANGE]
        return rows, []

    def _partitions(self, commits: Sequence[Commit], near: DataFrame | None) -> Column:
        """Build a partition filter for the ids in `near`. Rows written before the table was partitioned always match."""
        if near is None or not self._has_id_ranges(commits):
            return F.lit(True)
        return F.col(_ID_RANGE).isNull() | F.col(_ID_RANGE).isin(
            near.agg(F.collect_set(_id_range())).first()[0]
        )

    def _compaction_pays(self) -> bool:
        base_commit, *delta_commits = self._in_effect()
        if len(delta_commits) < COMPACT_AFTER_WRITES:
            return False
        delta_bytes = sum(
            (self.folder / commit.path).size() for commit in delta_commits
        )
        return (
            delta_bytes
            >= COMPACTION_THRESHOLD_RATIO * (self.folder / base_commit.path).size()
        )

    def _in_effect(self, version: int | None = None) -> list[Commit]:
        commits = [
            commit
            for commit in self.writes()
            if version is None or commit.version <= version
        ]
        if not commits:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        base_index = max(
            (index for index, commit in enumerate(commits) if commit.kind == WHOLE),
            default=0,
        )
        return commits[base_index:]

    def _current(
        self, commits: list[Commit], tombstones: bool, partition_filter: Column
    ) -> DataFrame:
        _, schema, keys = self._describe(commits[-1])
        rows = self._scan(commits, schema).where(partition_filter)
        if not keys:
            return rows
        if len(commits) > 1:
            # Aggregate only the keys of later commits; full rows are filtered by an anti join, never aggregated.
            delta_df = self._scan(commits[1:], schema).where(partition_filter)
            latest_versions_df = delta_df.groupBy(*keys).agg(
                F.max(_WRITTEN_IN).alias(_WRITTEN_IN)
            )
            join_conditions = [
                F.col(f"old.{key}") == F.col(f"new.{key}") for key in keys
            ]
            join_conditions.append(
                F.coalesce(f"old.{_WRITTEN_IN}", F.lit(-1))
                < F.col(f"new.{_WRITTEN_IN}")
            )
            rows = rows.alias("old").join(
                latest_versions_df.alias("new"), join_conditions, "left_anti"
            )
        if "_change_type" in schema.names:
            is_excluded = F.col("_change_type").isin(
                [PREIMAGE] if tombstones else [PREIMAGE, DELETE]
            )
            rows = rows.where(F.col("_change_type").isNull() | ~is_excluded)
        return rows

    def _scan(self, commits: Sequence[Commit], schema: StructType) -> DataFrame:
        dfs = []
        for _, group in groupby(
            commits,
            lambda commit: (commit.kind, type_sql(self._describe(commit).file_schema)),
        ):
            same_schema_commits = list(group)
            # Each commit is a separate partition root, which Spark would otherwise reject as conflicting directories.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            reader = reader.schema(self._describe(same_schema_commits[0]).file_schema)
            dfs.append(
                conform_to_schema(
                    reader.parquet(
                        *(
                            (self.folder / commit.path).path
                            for commit in same_schema_commits
                        )
                    ),
                    schema,
                )
            )
        return reduce(DataFrame.union, dfs)

    def _describe(self, commit: Commit) -> _TableMetadata:
        if commit not in self._descriptions:
            metadata = json.loads((self.folder / commit.path).read_text(_METADATA_FILE))
            schemas = (
                StructType.fromJson(metadata[name])
                for name in ("file_schema", "table_schema")
            )
            self._descriptions[commit] = _TableMetadata(*schemas, metadata["keys"])
        return self._descriptions[commit]

    def _write_whole(
        self,
        rows: DataFrame,
        commit: Commit,
        keys: list[str],
        partition_by: Sequence[str] = (),
    ) -> Commit:
        prior_commits = self.writes()
        staging_dir = self.folder.pending()
        target = self.folder / commit.path
        rows.write.partitionBy(*partition_by).parquet(staging_dir.path)
        self._require_unchanged(prior_commits)
        self._publish(
            staging_dir, target, commit, _TableMetadata(rows.schema, rows.schema, keys)
        )
        return commit

    def _require_unchanged(self, expected_commits: list[Commit]) -> None:
        if self.writes() != expected_commits:
            raise FileExistsError(
                f"another job wrote to {self.folder.path} meanwhile; run this one again"
            )

    def _publish(
        self, files: Folder, target: Folder, commit: Commit, description: _TableMetadata
    ) -> None:
        files.write_text(
            _METADATA_FILE,
            json.dumps(description._asdict(), default=StructType.jsonValue),
        )
        files.publish_as(target)
        self._descriptions[commit] = description


def _id_range() -> Column:
    return F.pmod(F.shiftright("id", ID_RANGE_BITS), F.lit(ID_PARTITIONS)).cast("int")


def get_file_stream_options(files_per_batch: int | None = None) -> dict[str, str]:
    """Return file stream options. Sets `maxFileAge`, as Spark would otherwise skip files a week older than the newest."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a `Table`, or a plain Parquet directory written by another tool."""
    table = Table(spark, path)
    return (
        spark.read.parquet(str(path))
        if table.folder.exists() and not table.exists()
        else table.read()
    )
