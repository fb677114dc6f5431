"""File utilities missing from the DataFrame API, for any file system the cluster can access."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its file system scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dir(spark: SparkSession, path: str, may_exist: bool = False) -> None:
    """Create a directory. Raise ``FileExistsError`` if it already exists, unless ``may_exist`` is set."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not may_exist and fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small metadata file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    _, temp_path = _get_hadoop_fs_and_path(spark, _temp_path(path))
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _temp_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")


def move_files(spark: SparkSession, folder: str, target_dir: str) -> None:
    """Move the non-hidden files in ``folder`` to ``target_dir`` one at a time. Safe to retry if interrupted."""
    fs, _ = _get_hadoop_fs_and_path(spark, target_dir)
    for name in list_names(spark, folder):
        if not fs.rename(
            _get_hadoop_fs_and_path(spark, f"{folder}/{name}")[1],
            _get_hadoop_fs_and_path(spark, f"{target_dir}/{name}")[1],
        ):
            raise OSError(f"Could not move {folder}/{name} to {target_dir}.")


def literal(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_files(
    spark: SparkSession, directories: str | Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Recursively list each file's ``path``, ``size_bytes`` and ``modified_at`` without reading its contents."""
    paths = [directories] if isinstance(directories, str) else list(directories)
    files_df = spark.read.load(
        paths, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(
        "path",
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def get_arrow_fs_and_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI from ``qualify_path``. Intended for use on executors."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


@contextmanager
def task_output(path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``path`` on success. Intended for use on executors.

    A failed task attempt leaves a hidden temporary file that readers ignore, and its retry uses the same final path.
    """
    fs, target_path = get_arrow_fs_and_path(path)
    temp_path = _temp_path(target_path)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, target_path)
