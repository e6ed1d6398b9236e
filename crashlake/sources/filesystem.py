"""File operations that Spark's readers do not provide, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI. Writers and the catalog resolve relative paths differently."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, or an empty list if ``folder`` does not exist."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    if not filesystem.exists(jvm_path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in filesystem.listStatus(jvm_path)
        if entry.isDirectory()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, jvm_path = hadoop_path(spark, folder)
    if not filesystem.mkdirs(jvm_path):
        raise OSError(f"Could not create {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.create(jvm_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small file, or an empty string if it does not exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    if not filesystem.exists(jvm_path):
        return ""
    with closing(filesystem.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
