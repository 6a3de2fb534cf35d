"""Replace the contents of live folders, with support for rollback from any point.

Moves are first recorded in a write-ahead journal. On error they are rolled back immediately. If the rollback also
fails, or the process crashes, the next run finds the journal and rolls them back.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.sources.files import list_files, move_files
from portal_lake.sources.folder import Folder
from portal_lake.sources.tasks import (
    for_each,
    for_each_batch,
    create_single_row_df,
    repartition_across_cores,
)

_SWAPPING = "swapping"
_RETIRING = "retiring"
_PLACING = "placing"
_SETTLED = "settled"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Promotion:
    """A journaled replacement of one or more folders. ``journal`` is the key of the journal folder."""

    spark: SparkSession
    folder: Folder
    journal: str

    def swap_folder(self, key: str, source_prefix: str, retired_prefix: str) -> None:
        """Rename ``key`` to ``retired_prefix + key``, then ``source_prefix + key`` to ``key``."""
        with self._undone_on_error(_SWAPPING):
            _swap_folders(
                self.folder,
                self.journal,
                [(source_prefix + key, key, retired_prefix + key)],
            )

    def swap_folders(
        self, folder_keys_df: DataFrame, source_prefix: str, retired_prefix: str
    ) -> None:
        """Swap each folder in a single-column DataFrame, as in :meth:`swap_folder`."""
        folder, journal_key = self.folder, self.journal

        def swap_batch(batch: list[dict]) -> None:
            _swap_folders(
                folder,
                journal_key,
                [
                    (
                        source_prefix + row["key"],
                        row["key"],
                        retired_prefix + row["key"],
                    )
                    for row in batch
                ],
            )

        with self._undone_on_error(_SWAPPING):
            for_each_batch(
                repartition_across_cores(folder_keys_df.toDF("key")), swap_batch
            )

    def replace_files(
        self,
        folder_keys_df: DataFrame,
        moves_df: DataFrame,
        retired_prefix: str,
        known_files_df: DataFrame | None = None,
    ) -> None:
        """Retire each file in the given folders, then apply ``moves_df``. Used on stores that cannot rename folders.

        Old files in ``known_files_df`` are retired without being listed, so the listing only contains files added by
        other writers.
        """
        with self._undone_on_error(_RETIRING):
            if known_files_df is not None:
                self._retire(known_files_df.toDF("object_key"), retired_prefix)
            self._retire(
                list_files(self.folder, folder_keys_df, recursive=True), retired_prefix
            )
            self._enter(_PLACING)
            move_files(self.folder, self._noted(_PLACING, moves_df))

    def undo(self) -> None:
        """Roll back all moves unless the promotion completed. This is idempotent."""
        state = (
            self.folder.read(self._state).decode()
            if self.folder.exists(self._state)
            else _SETTLED
        )
        if state == _SETTLED:
            return
        logger.warning("Undoing the unfinished promotion %s", self.journal)
        if state == _SWAPPING:
            folder = self.folder
            journal_folder_df = create_single_row_df(
                self.spark, key=f"{self.journal}/{_SWAPPING}"
            )
            for_each(
                list_files(folder, journal_folder_df),
                lambda entry: _rollback_swaps(folder, entry["object_key"]),
            )
        if state == _PLACING:
            self._move_back(_PLACING)
            self._enter(_RETIRING)
        self._move_back(_RETIRING)
        self._enter(_SETTLED)

    @property
    def _state(self) -> str:
        return f"{self.journal}/state"

    def _enter(self, state: str) -> None:
        self.folder.write(self._state, state.encode())

    @contextmanager
    def _undone_on_error(self, initial_state: str) -> Iterator[None]:
        self._enter(initial_state)
        try:
            yield
        except Exception:
            self.undo()
            raise
        self._enter(_SETTLED)

    def _retire(self, files_df: DataFrame, retired_prefix: str) -> None:
        moves_df = files_df.select(
            "object_key", F.concat(F.lit(retired_prefix), "object_key")
        )
        move_files(self.folder, self._noted(_RETIRING, moves_df), missing_ok=True)

    def _noted(self, step: str, moves_df: DataFrame) -> DataFrame:
        entry_key = f"{self.journal}/{step}/{uuid.uuid4().hex}"
        moves_df.toDF("source", "target").write.parquet(self.folder.uri(entry_key))
        return self._read(entry_key)

    def _read(self, entry_key: str) -> DataFrame:
        return self.spark.read.schema("source string, target string").parquet(
            self.folder.pattern(entry_key)
        )

    def _move_back(self, step: str) -> None:
        for entry in self.folder.entries(f"{self.journal}/{step}"):
            move_files(
                self.folder,
                self._read(entry.path).select("target", "source"),
                missing_ok=True,
            )


def _swap_folders(
    folder: Folder, journal_key: str, swaps: Sequence[tuple[str, str, str]]
) -> None:
    """Journal the swaps, then apply each as two renames. A retry completes a swap interrupted between the two."""
    folder.write(
        f"{journal_key}/{_SWAPPING}/{uuid.uuid4().hex}.json", json.dumps(swaps).encode()
    )
    for source_key, live_key, retired_key in swaps:
        # Check the live folder first: if the source still exists afterwards, the live folder was the old version.
        live_exists = folder.exists(live_key)
        if live_exists and not folder.exists(source_key):
            continue
        if live_exists:
            folder.move(live_key, retired_key)
        folder.move(source_key, live_key)


def _rollback_swaps(folder: Folder, entry_key: str) -> None:
    for source_key, live_key, retired_key in (
        json.loads(folder.read(entry_key)) if entry_key.endswith(".json") else ()
    ):
        if folder.exists(live_key) and not folder.exists(source_key):
            folder.move(live_key, source_key)
        if folder.exists(retired_key) and not folder.exists(live_key):
            folder.move(retired_key, live_key)
