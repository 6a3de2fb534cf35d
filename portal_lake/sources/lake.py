"""A data lake: one root folder whose stages and tables are replaced in full, and only once completely written.

Output from previous runs is never deleted. A replaced folder moves to ``retired/{run}/``, where
it stays available for rollback until the storage retention policy removes it.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.sources.files import list_files, move_files
from portal_lake.sources.folder import Folder, OwnedFolder
from portal_lake.sources.promotion import Promotion
from portal_lake.sources.tasks import create_single_row_df

DRAFT_FOLDER = "drafts"
RETIRED_FOLDER = "retired"

_JOURNAL_FOLDER = "promotions"


class Lake:
    """A data lake at ``root``, a path or URI with or without trailing slashes."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.folder = Folder.at(spark, root)

    def read(self, key: str) -> DataFrame:
        """Read the Parquet table at ``key`` with its stored schema."""
        return self.spark.read.parquet(self.folder.pattern(key))

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        """Yield a draft area for building folders without exposing them to readers.

        Anything not promoted is deleted on exit. On error it is kept for inspection.
        """
        self.recover()
        draft_folder = OwnedFolder(self.folder, DRAFT_FOLDER)
        yield Draft(self, draft_folder.name, f"{DRAFT_FOLDER}/{draft_folder.name}/")
        draft_folder.remove()

    def recover(self) -> None:
        """Roll back any promotions left incomplete by a crashed run."""
        for draft in self.folder.entries(DRAFT_FOLDER):
            for journal in self.folder.entries(f"{draft.path}/{_JOURNAL_FOLDER}"):
                Promotion(self.spark, self.folder, journal.path).undo()

    def bring_back(self, key: str) -> None:
        """Swap the folder ``key`` with its most recently retired version. A second call reverts the swap."""
        retired_runs = sorted(
            (entry.path for entry in self.folder.entries(RETIRED_FOLDER)), reverse=True
        )
        source_run = next(
            (run for run in retired_runs if self.folder.data_files(f"{run}/{key}")),
            None,
        )
        if source_run is None:
            raise FileNotFoundError(f"the lake has no earlier version of {key}")
        with self.draft() as draft:
            replace(draft, prefix=f"{source_run}/").promote(key)


@dataclass(frozen=True)
class Draft:
    """The folders under ``prefix``, laid out as they will be under the lake's root once ``run`` promotes them."""

    lake: Lake
    run: str
    prefix: str

    @property
    def folder(self) -> Folder:
        return self.lake.folder.child(self.prefix)

    def promote(self, key: str) -> None:
        """Replace the live folder ``key`` with its draft, rolling back on error."""
        if self.lake.folder.renames_folders:
            self._promotion().swap_folder(key, self.prefix, self._retired)
        else:
            self.promote_all(create_single_row_df(self.lake.spark, key=key))

    def promote_all(self, folder_keys_df: DataFrame) -> None:
        """Promote each folder in a single-column DataFrame, as in :meth:`promote`."""
        if self.lake.folder.renames_folders:
            self._promotion().swap_folders(folder_keys_df, self.prefix, self._retired)
        else:
            draft_files_df = list_files(self.folder, folder_keys_df, recursive=True)
            self.promote_files(
                folder_keys_df,
                draft_files_df.select(
                    F.concat(F.lit(self.prefix), "object_key"), "object_key"
                ),
            )

    def promote_files(
        self,
        folder_keys_df: DataFrame,
        moves_df: DataFrame,
        known_files_df: DataFrame | None = None,
    ) -> None:
        """Replace the entire contents of the given folders with individual files, without listing the new files.

        ``moves_df`` holds each file's source and target key in the lake. On an object store, where a move is a copy,
        each file is moved only once, and old files whose keys are in ``known_files_df`` need no listing either.
        """
        if self.lake.folder.renames_folders:
            draft_key = F.concat(F.lit(self.prefix), "target")
            move_files(
                self.lake.folder,
                moves_df.toDF("source", "target").select("source", draft_key),
            )
            self.promote_all(folder_keys_df)
        else:
            self._promotion().replace_files(
                folder_keys_df, moves_df, self._retired, known_files_df
            )

    @property
    def _retired(self) -> str:
        return f"{RETIRED_FOLDER}/{self.run}/"

    def _promotion(self) -> Promotion:
        journal_key = f"{DRAFT_FOLDER}/{self.run}/{_JOURNAL_FOLDER}/{uuid.uuid4().hex}"
        return Promotion(self.lake.spark, self.lake.folder, journal_key)
