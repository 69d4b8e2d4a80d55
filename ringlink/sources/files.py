"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_partition_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Return the sorted relative paths of the ``column=value`` folders ``depth`` levels below ``folder``."""
    paths = [""]
    for _ in range(depth):
        paths = [
            join(path, name)
            for path in paths
            for name in list_child_names(spark, join(folder, path))
            if "=" in name
        ]
    return sorted(paths)


def join(*parts: str) -> str:
    return "/".join(filter(None, parts))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raises ``FileExistsError`` if another writer created it first."""
    staging = ManagedFolder(spark, f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}")
    try:
        file_system, hadoop_path = _get_fs_and_path(spark, f"{staging.path}/text")
        stream = file_system.create(hadoop_path)
        stream.write(text.encode())
        stream.close()
        move(spark, f"{staging.path}/text", path)
    finally:
        staging.release()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    file_system, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_get_fs_and_path(spark, source)[1], target_path):
        error_type = FileExistsError if file_system.exists(target_path) else OSError
        raise error_type(f"{source} could not be renamed to {target}")


class ManagedFolder:
    """A folder created by this process. It is deleted on release and, unless ``lasting`` is set, when Spark exits."""

    def __init__(self, spark: SparkSession, path: str, *, lasting: bool = False):
        self.path = path
        self._spark = spark
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        if not lasting:
            self._file_system.deleteOnExit(self._location)

    def keep_as(self, path: str) -> None:
        """Move the completed folder to ``path`` and cancel its deletion on exit."""
        move(self._spark, self.path, path)
        self._file_system.cancelDeleteOnExit(self._location)
        self.path, self._location = path, _get_fs_and_path(self._spark, path)[1]

    def release(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
