"""File system helpers built on the Hadoop FileSystem API, supporting any path Spark can read."""

from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file found at or under ``path``, which may be a glob."""
    file_system, hadoop_path = _locate(spark, path)

    def iter_children(folder: Any) -> Iterator[Any]:
        entries = file_system.listStatusIterator(folder)
        while entries.hasNext():
            yield entries.next()

    def iter_data_files(entries: Iterable[Any]) -> Iterator[str]:
        for entry in entries:
            if entry.isDirectory():
                yield from iter_data_files(
                    filter(_is_visible, iter_children(entry.getPath()))
                )
            elif _is_visible(entry):
                yield entry.getPath().getName()

    return next(iter_data_files(file_system.globStatus(hadoop_path) or ()), None)


def create(spark: SparkSession, folder: str) -> str:
    """Create a folder and any missing parents, and return its fully qualified URI."""
    file_system, hadoop_path = _locate(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, hadoop_path = _locate(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a marker file, raising if it already exists."""
    file_system, target = _locate(spark, path)
    if not text:
        file_system.create(target, False).close()
        return
    folder, _, name = path.rpartition("/")
    temp_path = join(folder, f".{name}.draft")
    write_text(spark, temp_path, text)
    if file_system.exists(target) or not file_system.rename(
        _locate(spark, temp_path)[1], target
    ):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _is_visible(entry: Any) -> bool:
    return not entry.getPath().getName().startswith(("_", "."))


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
