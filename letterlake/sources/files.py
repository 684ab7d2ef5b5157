"""File system utilities for listing paths and reading and writing small files through the Hadoop API."""

import hashlib
import json

from pyspark.sql import SparkSession

from letterlake.errors import MissingDataError


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that code outside the JVM resolves the same location as Spark."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    file_system, pattern = resolve_hadoop_path(spark, f"{path}/{column}=*")
    return bool(file_system.globStatus(pattern))


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files and directories that match the glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Return a short digest that changes when a file or directory matching the glob pattern is replaced."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    digest = hashlib.sha256(pattern.encode())
    for status in file_system.globStatus(hadoop_path) or ():
        size = (
            status.getLen()
            if status.isFile()
            else file_system.getContentSummary(status.getPath()).getLength()
        )
        digest.update(f"|{size}:{status.getModificationTime()}".encode())
    return digest.hexdigest()[:16]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise MissingDataError(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file, returning an empty dict if it is missing or was truncated by an interrupted write."""
    try:
        return json.loads(read_bytes(spark, path))
    except (MissingDataError, ValueError):
        return {}
