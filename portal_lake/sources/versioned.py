"""Versioned Parquet tables that can be overwritten or upserted while they are being read.

Each write goes to a new version folder and is committed only once a manifest file lists it as live.
A job that fails midway therefore leaves the table unchanged. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from portal_lake.operators.joins import Lookup
from portal_lake.operators.ordering import get_latest_per_key
from portal_lake.sources.folder import Folder
from portal_lake.sources.lake import Lake

LIVE_FILE = "_LIVE"

_VERSION_PATTERN = re.compile(r"\d{8}-(?:full|changes)")
_COMPACTION_RATIO = 0.2


class SnapshotTable:
    """A table that reads from its latest committed snapshot."""

    def __init__(self, lake: Lake, key: str, schema: str | StructType):
        self.lake = lake
        self.key = key
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._live_versions())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        return self._scan([self._write(rows, "full", after=[])])

    def _write(self, rows: DataFrame, version_type: str, after: Sequence[str]) -> str:
        """Write ``rows`` as a new version, then commit a manifest listing the ``after`` versions followed by it."""
        latest_number = max(
            map(_parse_version_number, self._live_versions()), default=0
        )
        # Skip any folders left behind by failed writes.
        candidate_keys = (
            f"{self.key}/{number:08d}-{version_type}"
            for number in count(latest_number + 1)
        )
        version_key = next(
            key for key in candidate_keys if not self.lake.folder.exists(key)
        )
        rows.select(*self.schema.names).write.parquet(self.lake.folder.uri(version_key))
        version_names = (
            version.rpartition("/")[2] for version in [*after, version_key]
        )
        self.lake.folder.write(
            f"{self.key}/{LIVE_FILE}", "\n".join(version_names).encode()
        )
        return version_key

    def _scan(self, versions: Sequence[str]) -> DataFrame:
        return self.lake.spark.read.schema(self.schema).parquet(
            *map(self.lake.folder.pattern, versions)
        )

    def _live_versions(self) -> list[str]:
        return _live_versions(self.lake.folder, self.key)


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key. Upsert cost scales with the input size, not the table size.

    ``merge`` reduces rows to one per key. Its result must not depend on row order, duplicates or
    batching, which makes late and replayed upserts safe. Upserts are stored alongside the last full
    version and applied by :meth:`read`. Once ``fold_after`` upserts are pending, they are compacted into
    a new full version if they are large enough to justify a rewrite, and otherwise merged with each other.
    """

    def __init__(
        self,
        lake: Lake,
        key: str,
        schema: str | StructType,
        key_columns: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        fold_after: int = 32,
    ):
        super().__init__(lake, key, schema)
        self.keys = list(key_columns)
        self.merge = merge
        self.fold_after = fold_after

    @classmethod
    def by_latest(
        cls,
        lake: Lake,
        key: str,
        schema: str,
        key_columns: Sequence[str],
        order_by: Sequence[str],
    ) -> "KeyedTable":
        """Create a table that keeps the row with the highest ``order_by`` values for each key."""
        return cls(
            lake,
            key,
            schema,
            key_columns,
            lambda rows: get_latest_per_key(rows, key_columns, order_by),
        )

    def read(self) -> DataFrame:
        """Read the table with pending changes applied. If few keys changed, unchanged rows are not shuffled."""
        versions = self._live_versions()
        change_versions = _filter_change_versions(versions)
        if not change_versions:
            return self._scan(versions)
        changes_df = self._scan(change_versions)
        if len(change_versions) == len(versions):
            return self._merged(changes_df)
        base_df = self._scan(versions[:1])
        changed_keys = Lookup.of(changes_df.select(*self.keys), self.keys)
        if not changed_keys.is_small:
            return self._merged(base_df.union(changes_df))
        merged_df = self._merged(
            changes_df.unionByName(changed_keys.attach(base_df, "semi"))
        )
        return merged_df.unionByName(changed_keys.attach(base_df, "anti"))

    def upsert(self, rows: DataFrame) -> None:
        versions = self._live_versions()
        versions.append(self._write(self._merged(rows), "changes", after=versions))
        if len(_filter_change_versions(versions)) >= self.fold_after:
            self._shorten(versions)

    def fold(self) -> DataFrame:
        """Fully compact the table, applying all pending upserts, and return the new snapshot."""
        return self.replace(self.read())

    def _shorten(self, versions: list[str]) -> None:
        """Compact the newest versions.

        To limit write amplification, compaction extends to an older version only if the versions after it
        total at least ``_COMPACTION_RATIO`` of its size.
        """
        sizes = [
            sum(file.size for file in self.lake.folder.data_files(key))
            for key in versions
        ]
        candidate_indices = (
            index
            for index in range(len(sizes))
            if sum(sizes[index + 1 :]) >= _COMPACTION_RATIO * sizes[index]
        )
        start_index = next(candidate_indices, len(versions) - 2)
        if start_index <= 0:
            self.fold()
        else:
            self._write(
                self._merged(self._scan(versions[start_index:])),
                "changes",
                after=versions[:start_index],
            )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows.select(*self.schema.names)).select(*self.schema.names)


def superseded_versions(folder: Folder, key: str) -> Iterator[str]:
    """Return the version folders of the table at ``key`` that are no longer live, excluding any write in progress."""
    live_versions = _live_versions(folder, key)
    all_versions = (
        entry.path
        for entry in folder.scan(key)
        if _VERSION_PATTERN.fullmatch(entry.base_name)
    )
    return (
        version
        for version in all_versions
        if version not in live_versions
        and _parse_version_number(version) <= _parse_version_number(live_versions[-1])
    )


def _live_versions(folder: Folder, key: str) -> list[str]:
    """Return the live version keys from the manifest: the full version, if any, followed by the change versions."""
    try:
        return [
            f"{key}/{name}"
            for name in folder.read(f"{key}/{LIVE_FILE}").decode().split()
        ]
    except FileNotFoundError:
        return []


def _parse_version_number(version: str) -> int:
    return int(version.rpartition("/")[2].partition("-")[0])


def _filter_change_versions(versions: Sequence[str]) -> list[str]:
    return [key for key in versions if key.endswith("-changes")]
