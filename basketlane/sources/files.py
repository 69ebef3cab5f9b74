"""Files on any storage that Spark can reach, through Hadoop's FileSystem API.

Only names and small files pass through the driver; moving a file doesn't read it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import SparkSession

CALLS_AT_ONCE = 16


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path class) for ``path`` through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    path_cls = jvm.org.apache.hadoop.fs.Path
    return path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path_cls


def read_file(spark: SparkSession, name: str) -> str:
    """A small text file."""
    fs, path = hadoop_fs(spark, name)
    stream = fs.open(path(name))
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def first_line(spark: SparkSession, name: str) -> str:
    """The first line of a UTF-8 text file, without its end."""
    fs, path = hadoop_fs(spark, name)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(fs.open(path(name)), "UTF-8"))
    try:
        return (reader.readLine() or "").removeprefix("\ufeff")
    finally:
        reader.close()


def write_file(spark: SparkSession, name: str, text: str) -> None:
    """Writes a small text file that isn't there yet."""
    fs, path = hadoop_fs(spark, name)
    stream = fs.create(path(name), False)
    stream.write(bytearray(text.encode()))
    stream.close()


def move_file(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> None:
    """Moves one file in a single step. A file at ``target`` is an error, or is replaced if ``overwrite``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if overwrite else rename.NONE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(path(source), path(target), how)


def move_files(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Moves many files to names that aren't taken yet, several at a time, while ``moves`` is being read."""

    def move(names: tuple[str, str]) -> None:
        fs, path = hadoop_fs(spark, names[1])
        if fs.exists(path(names[1])) or not fs.rename(path(names[0]), path(names[1])):
            raise OSError(f"can't move {names[0]} to {names[1]}")

    with ThreadPoolExecutor(CALLS_AT_ONCE) as pool:
        moves = iter(moves)
        while part := list(islice(moves, 100 * CALLS_AT_ONCE)):
            list(pool.map(move, part))


def files_under(spark: SparkSession, folder: str) -> Iterator[str]:
    """The paths of all files below a folder, which may be missing."""
    fs, path = hadoop_fs(spark, folder)
    waiting = [path(folder)] if fs.exists(path(folder)) else []
    while waiting:
        for st in fs.listStatus(waiting.pop()):
            if st.isDirectory():
                waiting.append(st.getPath())
            else:
                yield st.getPath().toString()
