"""File operations missing from the DataFrame API, for any file system that Spark can read."""

import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_UNSAFE_NAME_PATTERN = re.compile(r"[%/:\\*?\[\]{}\x00-\x1f]|^[._]")
_UNESCAPED_PERCENT_PATTERN = re.compile("%(?![0-9A-Fa-f]{2})")
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_MAX_CONCURRENT_REQUESTS = 16
EMPTY_NAME = "%00"
LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)

File = TypeVar("File")
Result = TypeVar("Result")


def encode_name(text: str) -> str:
    """Convert text to a non-hidden file or folder name, percent-encoding only unsafe characters."""
    return (
        _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        or EMPTY_NAME
    )


def decode_name(name: str) -> str:
    """Reverse ``encode_name``. Names with invalid percent-encoding are returned unchanged."""
    if name == EMPTY_NAME:
        return ""
    return name if _UNESCAPED_PERCENT_PATTERN.search(name) else unquote(name)


def decode_uri_segment_expr(segment: str) -> str:
    """Return SQL that URL-decodes a URI segment, then applies the equivalent of ``decode_name``."""
    decode = "try_url_decode(replace({}, '+', '%2B'))".format
    name = decode(segment)
    return f"if({name} = '{EMPTY_NAME}', '', coalesce({decode(name)}, {name}))"


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers match the path literally."""
    return _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path)


def list_files(spark: SparkSession, paths: Iterable[str], pattern: str) -> DataFrame:
    """Recursively list files whose name matches a glob, with ``LISTING_SCHEMA`` as the schema.

    All ``paths`` must exist. The listing runs on the cluster and only opens files if ``content``
    is used.
    """
    if not (escaped_paths := list(map(literal_path, paths))):
        return spark.createDataFrame(
            [], f"{LISTING_SCHEMA}, _metadata struct<file_path: string>"
        )
    return spark.read.load(
        escaped_paths, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


def for_each_file(
    func: Callable[[File], Result], files: Iterable[File]
) -> list[Result]:
    """Apply ``func`` to each file in a thread pool, since small storage requests are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, files))


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(self._configuration)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, including scheme and authority."""
        return self._files.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under ``folder`` that match a glob ``pattern``."""
        matches = (
            self._files.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted on application exit. The path must not already exist."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._files.deleteOnExit(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        target_path = self._path(target)
        if self._files.exists(target_path):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def join_files(self, parts: Sequence[str], target: str, last_byte: bytes) -> None:
        """Concatenate ``parts`` in order by streaming them, possibly from another file system.

        The final byte, which is the trailing separator, is replaced with ``last_byte``.
        """
        copy_bytes = self._class("org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._files.create(self._path(target))) as out_stream:
            for part in parts:
                source = self._path(part)
                source_fs = source.getFileSystem(self._configuration)
                size = source_fs.getFileStatus(source).getLen() - (part == parts[-1])
                with closing(source_fs.open(source)) as in_stream:
                    limited = self._class("org.apache.hadoop.util.LimitInputStream")(
                        in_stream, size
                    )
                    copy_bytes(limited, out_stream, self._configuration, False)
            out_stream.write(last_byte)

    def delete_folder(self, path: str) -> None:
        """Recursively delete a folder. Only use this on folders the caller created in this run."""
        if not self._files.delete(self._path(path), True):
            raise OSError(f"could not delete {path}")

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, path: str, content: bytes) -> None:
        with closing(self._files.create(self._path(path))) as stream:
            stream.write(content)

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        self.write_bytes(temp_path, text.encode())
        self.rename(temp_path, path)

    def _class(self, name: str):
        return getattr(self._jvm, name)
