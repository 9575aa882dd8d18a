"""File system helpers that resolve paths through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory`` (non-recursive), or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def check_replaceable(
    spark: SparkSession, path: str, output_glob: str = "{part-*,_*,.*}"
) -> None:
    """Raise if ``path`` exists and is not a directory of only Spark output, so a mistyped path cannot destroy data."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(output_glob)
    n_output_files = (
        len(fs.listStatus(hadoop_path, output_filter))
        if fs.isDirectory(hadoop_path)
        else 0
    )
    if n_output_files < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier run; choose another folder"
        )


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 2**31 - 1) -> bytes:
    """Read up to ``max_bytes`` from the start of a file. Only omit the limit for small files."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    return read_bytes(spark, path).decode()


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    write_bytes_atomic(spark, path, text.encode())
