"""Hadoop FileSystem helpers that work with local, HDFS and object store paths."""

import contextlib
import json
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import SparkSession

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str | None) -> str | None:
    """Hash file metadata under ``path`` to detect added, removed or rewritten data files without reading them."""
    if path is None:
        return None
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return f"{path}#{files_df.selectExpr('bit_xor(xxhash64(path, length, modificationTime))').first()[0]}"


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename_if_absent(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or folder to ``target``. Do nothing if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if not fs.exists(target_path) and not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not publish {source} as {target}")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class ManagedFolder:
    """A folder created and owned by this object. Existing paths are rejected so that it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self.path = join(parent, name)
        self._system, self._location = _get_fs_and_path(spark, self.path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{self.path} exists already")
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent``. Only the new folder is deleted when Spark exits."""
    folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``, which only a local master can do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_run_folder(spark: SparkSession) -> str:
    with _run_folders_lock:
        parent = get_shared_folder(spark)
        run_key = (spark.sparkContext.applicationId, parent)
        if run_key not in _run_folders:
            _run_folders[run_key] = create_temp_folder(spark, parent, "riskframe")
    return _run_folders[run_key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique shared storage path ending in ``name``, deleted when its ``scratch_scope`` or Spark exits."""
    return join(
        _scope_folder.get() or _get_run_folder(spark), f"{uuid.uuid4().hex[:12]}-{name}"
    )


def create_scratch_folder(spark: SparkSession, name: str) -> ManagedFolder:
    """Create a folder at a ``scratch_path``. The caller may delete it before automatic cleanup."""
    return ManagedFolder(spark, *posixpath.split(scratch_path(spark, name)))


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Write results to paths allocated outside the block."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()
