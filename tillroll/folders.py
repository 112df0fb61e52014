"""Folder utilities for Hadoop-compatible file systems, and the cluster's shared work folder."""

import secrets
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Embedded in every generated name so that this process can identify its own files.
_RUN_TOKEN = secrets.token_hex(8)


class Folder:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def child(self, name: str) -> "Folder":
        """Return the subfolder with the given name."""
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self._files.listStatus(self._root) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def url_of(self, name: str) -> str:
        """Return an entry's absolute path as a percent-encoded URL."""
        return self._files.makeQualified(self._entry(name)).toUri().toASCIIString()

    def create(self, name: str, content: bytes = b"") -> None:
        """Write a small file, failing if it exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating the target's parent folders if needed."""
        target = self._entry(new_name)
        if "/" in new_name:
            self._files.mkdirs(target.getParent())
        if not self._files.rename(self._entry(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Delete an entry, failing unless this run named it with :func:`make_unique_name`."""
        if not made_in_this_run(name):
            raise PermissionError(f"{name} in {self.path} was not made by this run")
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set it as the checkpoint directory.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only local sessions fall back
    to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillroll-")
    uri = Folder(spark, folder).uri
    if not (context.getCheckpointDir() or "").startswith(uri):
        context.setCheckpointDir(uri)
    return uri


def make_unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs."""
    return f"{prefix}-{_RUN_TOKEN}{secrets.token_hex(8)}"


def made_in_this_run(name: str) -> bool:
    """Return whether a name contains this process's token from :func:`make_unique_name`."""
    return _RUN_TOKEN in name


def make_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder for one run's tables."""
    return f"{get_shared_folder(spark)}/{make_unique_name(purpose)}"
