"""File and folder utilities for any Hadoop-compatible file system. None of them delete data."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders matching a path or glob, or an empty list if none match."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM, since fetching them one by one takes three Py4J calls each.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for ``path``, or None if it is not on a local or mounted disk."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Atomically rename a staged folder to ``target``, which must not exist yet."""
    fs, source = _get_filesystem_and_path(spark, staged)
    _, destination = _get_filesystem_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} was written by another process")
    if not fs.rename(source, destination):
        raise OSError(f"could not publish {staged} as {target}")
