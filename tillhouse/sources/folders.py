"""Read and write a directory of files as rows of `file_path`, `modified_at` and `file_bytes`.

Paths are relative to the directory, and subdirectories are included.
"""

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.runtime.jobs import create_local_df
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.session import pickle_module_by_value, get_shuffle_partitions
from tillhouse.schemas import BOOLEAN, TEXT, TIMESTAMP, build_schema

pickle_module_by_value(__name__)

# Called in a task to resolve a directory's Hadoop URI to a PyArrow file system and path.
FileSystemOpener = Callable[[str], tuple[FileSystem, str]]

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Matches the hidden paths that Spark excludes from file listings.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Replacements applied after percent-encoding: restore path separators, encode wildcards and any
# dot or underscore that would hide a file, and split names that are too long for a file system
# across subdirectories.
_CONTINUATION_MARKER = "~/~"
_ENCODING_STEPS = (
    (r"(?<=.)(?<!%2F)%2F(?!\z)", "/"),
    (r"\*", "%2A"),
    (r"(?<![^/])\.", "%2E"),
    (r"(?<![^/])_|_(?![^/])", "%5F"),
    (r"[^/]{200}(?=[^/])", "$0" + _CONTINUATION_MARKER),
)


def arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path (the default `FileSystemOpener`).

    Credentials come from the executors' environment, not from Hadoop.
    """
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def read_files(
    folder: SharedPath, opener: FileSystemOpener = arrow_file_system
) -> DataFrame:
    """Read all files under `folder`, including zero-byte files."""
    empty_files_df = list_empty_files(folder, opener).withColumn(
        "file_bytes", F.lit(b"")
    )
    return read_non_empty_files(folder).unionByName(
        empty_files_df, allowMissingColumns=True
    )


def read_non_empty_files(folder: SharedPath) -> DataFrame:
    """Read files with Spark's `binaryFile` source, which skips zero-byte files."""
    binary_df = folder.spark.read.load(
        str(folder), "binaryFile", recursiveFileLookup=True
    )
    return _to_file_rows(binary_df, folder)


def filter_empty_files(files_df: DataFrame) -> DataFrame:
    """Return zero-byte files, which `read_non_empty_files` and `stream_files` skip once written."""
    return files_df.filter(F.length("file_bytes") == 0)


def landing_reader(
    folder: SharedPath, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that ingests each file under `folder` once, regardless of its age."""
    reader = folder.spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_files(folder: SharedPath, files_per_batch: int | None = None) -> DataFrame:
    """Stream files as they arrive. Spark skips zero-byte files; see `list_empty_files`."""
    binary_df = landing_reader(folder, files_per_batch).load(
        str(folder), "binaryFile", _BINARY_FILE_SCHEMA
    )
    return _to_file_rows(binary_df, folder)


def list_empty_files(
    folder: SharedPath, opener: FileSystemOpener = arrow_file_system
) -> DataFrame:
    """Return the `file_path` of each zero-byte file under `folder`, using a distributed listing."""
    entry_schema = build_schema(file_path=TEXT, is_folder=BOOLEAN)
    list_entries = partial(_list_folders, opener, folder.uri)
    root_df = create_local_df(folder.spark, [("", True)], entry_schema)
    top_level_df = root_df.mapInArrow(partial(list_entries, False), entry_schema)
    partitioned_df = top_level_df.repartition(
        get_shuffle_partitions(folder.spark), "file_path"
    )
    return partitioned_df.mapInArrow(partial(list_entries, True), entry_schema).select(
        "file_path"
    )


def write_files(
    files_df: DataFrame,
    folder: SharedPath,
    opener: FileSystemOpener = arrow_file_system,
) -> None:
    """Write each row as a file under `folder`, in parallel.

    Paths come from the data, so they are percent-encoded to prevent path traversal and names that
    Spark treats as hidden. Use `decode_path` to restore them after reading.
    """
    encoded_df = files_df.select(
        _encode_path(F.col("file_path")).alias("name"), "file_bytes"
    )
    written_df = encoded_df.mapInArrow(
        partial(_write_batches, opener, folder.uri), "name string"
    )
    written_df.write.format("noop").mode("append").save()


def decode_path(file_path: Column) -> Column:
    """Decode a path that was encoded by `write_files`."""
    return F.url_decode(F.replace(file_path, F.lit(_CONTINUATION_MARKER)))


def _encode_path(file_path: Column) -> Column:
    encoded = F.url_encode(file_path)
    for pattern, replacement in _ENCODING_STEPS:
        encoded = F.regexp_replace(encoded, pattern, replacement)
    return encoded


def _write_batches(
    opener: FileSystemOpener, uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = opener(uri)
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["file_bytes"]):
            parent = posixpath.dirname(f"{root}/{name}")
            file_system.create_dir(parent)
            # Write then rename, so a task that fails mid-write leaves only a hidden temp file.
            temp_path = f"{parent}/.draft-{uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_py())
            file_system.move(temp_path, f"{root}/{name}")
        yield batch.select(["name"])


def _to_file_rows(binary_df: DataFrame, folder: SharedPath) -> DataFrame:
    return binary_df.select(
        _relative_path(F.col("_metadata.file_path"), folder).alias("file_path"),
        F.col("modificationTime").cast(TIMESTAMP).alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )


def _list_folders(
    opener: FileSystemOpener,
    uri: str,
    recursive: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Expand each directory into its zero-byte files, plus subdirectories unless `recursive`."""
    file_system, root = opener(uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for folder in batch.filter(batch["is_folder"])["file_path"].to_pylist():
            listing = file_system.get_file_info(
                FileSelector(f"{root}/{folder}", recursive=recursive)
            )
            entries = [
                {
                    "file_path": posixpath.relpath(entry.path, root),
                    "is_folder": not entry.is_file,
                }
                for entry in listing
                if (entry.size == 0 if entry.is_file else not recursive)
            ]
            visible_entries = [
                entry
                for entry in entries
                if not _HIDDEN_PATH_PATTERN.search(entry["file_path"])
            ]
            yield pa.RecordBatch.from_pylist(visible_entries, batch.schema)


def _relative_path(uri: Column, folder: SharedPath) -> Column:
    path = F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    prefix = unquote(urlsplit(folder.uri).path).rstrip("/") + "/"
    return F.substr(decoded, F.lit(len(prefix) + 1))
