"""Upserts on plain Parquet."""

import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestrata.operators.frames import local_frame
from carestrata.operators.keyed import latest_per_key
from carestrata.sources.workspace import Workspace


class _VersionManifest(NamedTuple):
    """The directories that make up a version: its base snapshot, followed by any deltas."""

    version: int = -1
    parts: Sequence[str] = ()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key and versions numbered from 0.

    Each version stores only its changed rows as a delta. Deltas are compacted into a new snapshot once they
    exceed ``compact_at`` times the snapshot size, so upsert cost scales with the changes rather than the table.
    Below that threshold, more than ``max_changes`` deltas are merged into one to bound read amplification.

    A version is committed once its manifest is written. Commits alternate between two pointer files, so a
    failed write loses no data. Directories written by this instance are deleted once neither manifest
    references them; those from earlier runs are only listed, by ``replaced_folders``.
    """

    folder: Workspace
    keys: Sequence[str]
    schema: StructType
    compact_at: float = 0.5
    max_changes: int = 16
    _written: set[str] = field(default_factory=set, init=False)

    def next_version(self) -> int:
        return self._pointers()[-1].version + 1

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._rows(self._pointers()[-1].parts)

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Upsert ``updates_df`` by key and commit it as ``version``. Replaying a committed version changes nothing."""
        latest_manifest = self._pointers()[-1]
        if version <= latest_manifest.version:
            # A replayed micro-batch must still be evaluated so that the stream updates its state.
            updates_df.write.format("noop").mode("append").save()
            return
        updates_df = updates_df.select(
            *self.schema.names, F.lit(version).cast("bigint").alias("_version")
        )
        snapshot, *deltas = parts = [
            *latest_manifest.parts,
            self._write(f"rows-{version}", updates_df),
        ]
        if sum(map(self.folder.size, deltas)) > self.compact_at * self.folder.size(
            snapshot
        ):
            parts = [self._write(f"snapshot-{version}", self._rows(parts))]
        elif len(deltas) > self.max_changes:
            parts = [snapshot, self._write(f"merged-{version}", self._latest(deltas))]
        self.folder.write_json(
            f"_pointer_{version % 2}.json", _VersionManifest(version, parts)._asdict()
        )
        for name in self._written - self._needed():
            self.folder.delete(name)
            self._written.remove(name)

    def replaced_folders(self) -> list[str]:
        """List unreferenced directories from earlier runs, for a retention job to remove."""
        referenced = self._needed()
        return sorted(
            path
            for path in self.folder.find("*-[0-9]*")
            if path.rpartition("/")[2] not in referenced
        )

    def _pointers(self) -> list[_VersionManifest]:
        """Return the readable manifests, oldest first."""
        manifests = [_VersionManifest()]
        for name in filter(self.folder.exists, ("_pointer_0.json", "_pointer_1.json")):
            with suppress(json.JSONDecodeError):
                manifests.append(_VersionManifest(**self.folder.read_json(name)))
        return sorted(manifests)

    def _needed(self) -> set[str]:
        return {name for manifest in self._pointers() for name in manifest.parts}

    def _write(self, name: str, df: DataFrame) -> str:
        self.folder.write_table(name, df)
        self._written.add(name)
        return name

    def _latest(self, deltas: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            StructType([*self.schema]).add("_version", "long")
        )
        return latest_per_key(
            reader.parquet(*map(self.folder.path, deltas)), self.keys, ["_version"]
        )

    def _rows(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return local_frame(self.folder.spark, [], self.schema)
        snapshot_df = self.folder.read_table(parts[0], self.schema)
        if len(parts) == 1:
            return snapshot_df
        updates_df = self._latest(parts[1:]).drop("_version")
        return (
            snapshot_df.join(updates_df, list(self.keys), "left_anti")
            .unionByName(updates_df)
            .select(*self.schema.names)
        )
