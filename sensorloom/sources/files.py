"""Directory operations on any Hadoop-compatible file system, using the cluster's credentials."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_local_path(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is on the local file system, not HDFS or an object store."""
    return _get_fs_and_path(spark, location)[0].getUri().getScheme() == "file"


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, which resolves the same in any process."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """The names inside `folder`; none if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(path)]


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Atomically rename the staging directory `draft` to `target`, failing if `target` exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} has been published by another writer")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, draft)[1], target_path):
        raise OSError(f"could not publish {draft} as {target}")


def delete_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`. Use only on directories created by the current job."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.delete(path, True):
        raise OSError(f"could not delete {folder}")


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
