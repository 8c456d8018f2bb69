"""Small-file operations on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_INCOMPLETE_FILE_ERRORS = ("FileNotFoundException", "EOFException", "ChecksumException")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in ``folder`` in descending order, or nothing if it does not exist."""
    # Glob results are sorted, unlike directory listings, so callers can stop iterating early.
    fs, pattern = resolve_hadoop_path(spark, f"{escape_glob(folder)}/*")
    for status in reversed(fs.globStatus(pattern) or []):
        yield status.getPath().getName()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_text_if_complete(spark: SparkSession, path: str) -> str | None:
    """Read a file, or return None if it is missing or partially written. Other errors propagate."""
    try:
        return read_text(spark, path)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _INCOMPLETE_FILE_ERRORS:
            return None
        raise


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def create_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a text file. Fails if ``path`` exists, unless ``overwrite`` is set."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
