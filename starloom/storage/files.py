"""File operations for any Hadoop-compatible file system (HDFS, object store, local disk)."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if accessing ``path`` requires a Hadoop connector."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so readers never see a partial write."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, True).close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is removed when the application ends."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short digest that changes when files under ``paths`` are added or replaced.

    Hashes each file's path, length and modification time without reading its content. Folders are
    excluded because object stores don't track their modification times.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest_sql = "hex(nvl(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files_df.selectExpr(digest_sql).first()[0]
