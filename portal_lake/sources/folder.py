"""A folder on shared storage, accessible from both Spark and its Python workers."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import suppress
from datetime import UTC, datetime
from functools import cached_property

from pyarrow import NativeFile
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?",
    re.DOTALL,
)
_S3_SCHEMES = ("s3", "s3a", "s3n")
_HIERARCHICAL_SCHEMES = ("file", "hdfs", "viewfs")

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


class Folder:
    """Files addressed by keys relative to a root URI. Each task that receives an instance opens its own connection."""

    def __init__(self, root: str, s3_options: Mapping[str, str] | None = None):
        if not _URI_PATTERN.fullmatch(root):
            raise ValueError(f"{root!r} is not a URI; use Folder.at to resolve a path")
        self.root = root.rstrip("/")
        self.s3_options = dict(s3_options or {})

    @classmethod
    def at(cls, spark: SparkSession, location: str | os.PathLike) -> "Folder":
        """Return the folder at a URI, or at a path on the session's default file system.

        S3 access uses the endpoint and credentials configured in the session.
        """
        root = _as_uri(spark, os.fspath(location))
        return cls(
            root,
            (
                _s3_options(spark)
                if _URI_PATTERN.fullmatch(root)["scheme"] in _S3_SCHEMES
                else None
            ),
        )

    def __reduce__(self):
        return type(self), (self.root, self.s3_options)

    def __repr__(self) -> str:
        return f"Folder({self.root!r})"

    def child(self, key: str) -> "Folder":
        return type(self)(self.uri(key), self.s3_options)

    @cached_property
    def renames_folders(self) -> bool:
        """Whether the file system supports atomic renames. Object stores copy file by file instead."""
        return _URI_PATTERN.fullmatch(self.root)["scheme"] in _HIERARCHICAL_SCHEMES

    def uri(self, key: str) -> str:
        """Return the URI of ``key`` for Spark writers."""
        return f"{self.root}/{_validate_key(key)}"

    def pattern(self, key: str) -> str:
        """Return the escaped URI of ``key`` for Spark readers, which treat paths as globs."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self.uri(key))

    def info(self, key: str) -> arrow_fs.FileInfo:
        return self._files.get_file_info(_validate_key(key))

    def exists(self, key: str) -> bool:
        return self.info(key).type != arrow_fs.FileType.NotFound

    def entries(self, key: str, recursive: bool = False) -> list[arrow_fs.FileInfo]:
        """List the files and folders in ``key``, or return an empty list if it does not exist."""
        selector = arrow_fs.FileSelector(
            _validate_key(key), allow_not_found=True, recursive=recursive
        )
        return self._files.get_file_info(selector)

    def scan(self, key: str, recursive: bool = False) -> Iterator[arrow_fs.FileInfo]:
        """Like :meth:`entries`, but stream the names on a mounted file system to support folders of any size.

        Sizes and modification times would need a stat call per file there, so use :meth:`info` to get them. Arrow's
        clients for other stores return a whole directory level at once, including sizes and modification times.
        """
        is_mounted = _URI_PATTERN.fullmatch(self.root)["scheme"] == "file"
        for entry in (
            self._names(_validate_key(key)) if is_mounted else self.entries(key)
        ):
            yield entry
            if recursive and not entry.is_file:
                yield from self.scan(entry.path, recursive)

    def top_folders(self) -> list[str]:
        selector = arrow_fs.FileSelector("", allow_not_found=True)
        return sorted(
            entry.base_name
            for entry in self._files.get_file_info(selector)
            if not entry.is_file
        )

    def data_files(self, key: str) -> list[arrow_fs.FileInfo]:
        """List the files directly in ``key``, excluding marker and checksum files."""
        return [
            entry
            for entry in self.entries(key)
            if entry.is_file and entry.base_name[0] not in "._"
        ]

    def open(self, key: str) -> NativeFile:
        return self._files.open_input_file(_validate_key(key))

    def read(self, key: str) -> bytes:
        with self.open(key) as file:
            return file.read()

    def create(self, key: str) -> NativeFile:
        try:
            return self._files.open_output_stream(_validate_key(key), compression=None)
        except FileNotFoundError:
            self._make_parent(key)
            return self._files.open_output_stream(_validate_key(key), compression=None)

    def write(self, key: str, content: bytes) -> None:
        """Write a file atomically, so readers never see partial content at ``key``."""
        temp_key = posixpath.join(
            posixpath.dirname(key), f".{uuid.uuid4().hex}.partial"
        )
        with self.create(temp_key if self.renames_folders else key) as file:
            file.write(content)
        if self.renames_folders:
            self._files.move(temp_key, _validate_key(key))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. Idempotent: succeeds if an earlier attempt already completed the move."""
        # Try the move first: creating the target folder locks its parent, and only the first of many moves needs it.
        with suppress(OSError):
            self._files.move(_validate_key(source), _validate_key(target))
            return
        self._make_parent(target)
        try:
            self._files.move(_validate_key(source), _validate_key(target))
        except OSError:
            if self.exists(source) or not self.exists(target):
                raise

    def _names(self, key: str) -> Iterator[arrow_fs.FileInfo]:
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            self._files.base_path + key
        ) as dir_entries:
            for entry in dir_entries:
                file_type = (
                    arrow_fs.FileType.Directory
                    if entry.is_dir()
                    else arrow_fs.FileType.File
                )
                yield arrow_fs.FileInfo(f"{key}/{entry.name}", file_type)

    def _make_parent(self, key: str) -> None:
        if self.renames_folders:
            self._files.base_fs.create_dir(
                self._files.base_path + posixpath.dirname(_validate_key(key))
            )

    @cached_property
    def _files(self) -> arrow_fs.SubTreeFileSystem:
        scheme, authority, path = _URI_PATTERN.fullmatch(self.root).groups(default="")
        if scheme == "file":
            return arrow_fs.SubTreeFileSystem(path, arrow_fs.LocalFileSystem())
        if scheme in _S3_SCHEMES:
            return arrow_fs.SubTreeFileSystem(
                authority + path, arrow_fs.S3FileSystem(**self.s3_options)
            )
        filesystem, bucket = arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}")
        return arrow_fs.SubTreeFileSystem(bucket.rstrip("/") + path, filesystem)


class OwnedFolder:
    """A new folder under ``key`` with a unique, time-sortable name. Only these folders are ever deleted."""

    def __init__(self, parent: Folder, key: str):
        self.name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        self._parent, self._key = parent, f"{_validate_key(key)}/{self.name}"
        parent._files.create_dir(self._key)
        self.folder = parent.child(self._key)

    def remove(self) -> None:
        if self._parent.exists(self._key):
            self._parent._files.delete_dir(self._key)


def _as_uri(spark: SparkSession, location: str) -> str:
    if _URI_PATTERN.fullmatch(location):
        return location
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(f"give an absolute path or a URI instead of {location!r}")
    return default_fs.rstrip("/") + location


def _s3_options(spark: SparkSession) -> dict[str, str]:
    options = {
        option: spark.conf.get(hadoop_key, None)
        or spark.conf.get(f"spark.hadoop.{hadoop_key}", None)
        for hadoop_key, option in _S3_OPTIONS.items()
    }
    return {option: value for option, value in options.items() if value}


def _validate_key(key: str) -> str:
    key = key.rstrip("/")
    if not {"", ".", ".."}.isdisjoint(key.split("/")):
        raise ValueError(f"{key!r} does not name a place inside the folder")
    return key
