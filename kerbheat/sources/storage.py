"""Directory listings and small marker files on any file system that Spark can read."""

import re
import uuid
from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import SparkSession

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def build_partition_path(table: str, column: str, value: str) -> str:
    """Return the Hive-style ``column=value`` partition path under ``table``, escaped for partition discovery."""
    escaped = re.sub(
        r"[^\w .\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{table}/{column}={escaped or _NULL_PARTITION_VALUE}"


def parse_partition_value(folder_name: str, column: str) -> str | None:
    """Return the value in a partition directory name, or ``None`` if it is not a partition of ``column``."""
    if not folder_name.startswith(f"{column}="):
        return None
    escaped = folder_name.removeprefix(f"{column}=")
    return "" if escaped == _NULL_PARTITION_VALUE else unquote(escaped)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether the glob ``pattern`` matches any file or directory."""
    fs, path = _locate(spark, pattern)
    return bool(fs.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``: empty if it is missing, or its own name if it is a file."""
    fs, path = _locate(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def depth(spark: SparkSession, folder: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, path = _locate(spark, folder)
    return fs.makeQualified(path).depth()


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, path = _locate(spark, folder)
    return fs.getContentSummary(path).getLength()


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files with this name."""
    return name.startswith(("_", "."))


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker = _locate(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def check_safe_to_overwrite(
    spark: SparkSession, folder: str, part_pattern: str
) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains anything but ``part_pattern`` matches and Spark's own files."""
    for name in list_names(spark, folder):
        if not any(
            fnmatchcase(name, pattern)
            for pattern in (part_pattern, "_SUCCESS", "_temporary", ".*.crc")
        ):
            raise FileExistsError(
                f"{folder} holds {name!r}, which is not part of an earlier result"
            )


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _locate(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    fs, path = _locate(spark, f"{folder}/{name}")
    _, temp_path = _locate(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{folder}/{name}")


def delete_owned_path(spark: SparkSession, folder: str) -> None:
    """Recursively delete a path the caller named and created in this run. Never pass an externally supplied path."""
    fs, path = _locate(spark, folder)
    fs.delete(path, True)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a path, including the scheme of the file system Spark resolves it to."""
    fs, path = _locate(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no public API for these."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
