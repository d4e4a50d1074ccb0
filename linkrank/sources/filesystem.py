"""Small-file utilities on the Hadoop FileSystem API, supporting any path that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_scoped_folders: ContextVar[list["OwnedFolder"]] = ContextVar("made_in_block")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves identically on every machine."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    filesystem, hadoop_path = _resolve(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` if the path already exists.

    Conflicts between concurrent writers are detected only on filesystems where a rename never
    overwrites a file, such as HDFS. Object stores do not guarantee this.
    """
    filesystem, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    _create_file(filesystem, temp_path, text.encode())
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def write_temp_file(
    spark: SparkSession, folder: str, suffix: str, content: bytes
) -> str:
    """Create a small, uniquely named file that is deleted when the application exits."""
    path = f"{folder}/linkrank-{uuid.uuid4().hex}{suffix}"
    filesystem, hadoop_path = _resolve(spark, path)
    _create_file(filesystem, hadoop_path, content)
    filesystem.deleteOnExit(hadoop_path)
    return qualify_path(spark, path)


def _create_file(filesystem, hadoop_path, content: bytes) -> None:
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class OwnedFolder:
    """A temporary folder created by this application and deleted when it exits."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _resolve(spark, path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)
        _scoped_folders.get([]).append(self)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)


@contextmanager
def temporary_folders() -> Iterator[None]:
    """On leaving the block, delete every :class:`OwnedFolder` this thread created inside it.

    Long-running applications should wrap each unit of work in this and store the results before
    the block ends, so that checkpoints do not accumulate until the application exits.
    """
    created_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()
