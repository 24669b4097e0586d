"""Shared storage utilities for intermediate tables and small-file operations on any Hadoop file system."""

import io
import json
import logging
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import NamedTuple, Self
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicklens.session import default_settings

logger = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE.json"
HIDDEN_PREFIXES = (".", "_")

# Parquet options for rows of 1 MB or more. With the defaults, writers and readers would buffer hundreds of them.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
}

# Shuffle files are not needed once the result is written, but by default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_job_scratch: ContextVar["Scratch | None"] = ContextVar("job_scratch", default=None)
_contexts_with_package = WeakSet()
_ship_package_lock = threading.Lock()


class FileInfo(NamedTuple):
    """Metadata for a file in a directory listing."""

    uri: str
    name: str
    size: int
    modified: int


def _to_file_info(entry) -> FileInfo:
    return FileInfo(
        entry.getPath().toString(),
        entry.getPath().getName(),
        entry.getLen(),
        entry.getModificationTime(),
    )


class SharedPath:
    """A path on any file system Spark is configured for: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def sibling(self, name: str) -> "SharedPath":
        return (
            SharedPath(
                self._spark, self._fs.makeQualified(self._path).getParent().toString()
            )
            / name
        )

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has_content(self) -> bool:
        """Return whether this path is a file or a non-empty directory."""
        return self.exists() and self._fs.listStatusIterator(self._path).hasNext()

    def files(self) -> list[FileInfo]:
        """List this file or the files in this directory. Like Spark, skip names starting with a dot or underscore."""
        if not self.exists():
            return []
        all_files = [
            _to_file_info(entry)
            for entry in self._fs.listStatus(self._path)
            if entry.isFile()
        ]
        return sorted(
            file for file in all_files if not file.name.startswith(HIDDEN_PREFIXES)
        )

    def first_file(self) -> FileInfo | None:
        """Return an arbitrary entry of :meth:`files` without listing the whole directory."""
        entries = self._fs.listStatusIterator(self._path) if self.exists() else None
        while entries and entries.hasNext():
            if (entry := entries.next()).isFile() and not (
                file := _to_file_info(entry)
            ).name.startswith(HIDDEN_PREFIXES):
                return file
        return None

    def entry_names(self) -> list[str]:
        """Return the sorted names of the files and subdirectories in this directory."""
        return (
            sorted(
                entry.getPath().getName() for entry in self._fs.listStatus(self._path)
            )
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def commit_text(self, text: str) -> None:
        """Create a small file that appears whole or not at all. Fails if it already exists."""
        temp_file = self.sibling(f".draft-{uuid.uuid4().hex}")
        temp_file.write_text(text)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self._text)

    def new_scratch_folder(self) -> "ScratchFolder":
        return ScratchFolder(self)


class ScratchFolder(SharedPath):
    """A uniquely named temporary subdirectory, deleted by :meth:`remove` or on application exit."""

    def __init__(self, parent: SharedPath):
        super().__init__(parent._spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def get_shared_dir(spark: SparkSession) -> SharedPath:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicklens-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    default_dir = str(get_shared_dir(spark) / f"output-{uuid.uuid4().hex}")
    logger.info("No output folder given; writing to %s", default_dir)
    return default_dir


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark an output path as safe to overwrite on reruns. Raise if it holds data not written by this library."""
    output = SharedPath(spark, path)
    marker = output.sibling(f".{output.name}.clicklens")
    if not marker.exists():
        if output.has_content():
            raise FileExistsError(
                f"{path} was not written by clicklens, so it will not be replaced"
            )
        marker.write_text("")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any previous run's output, and read it back."""
    claim_output_path(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_table(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    source: str,
    **metadata,
) -> dict:
    """Write a table unless a complete one from the same ``source`` exists, and return its completion record.

    The record includes ``metadata`` and is written last, to a marker file in the table's directory. An interrupted
    write therefore leaves no marker, and the table is rebuilt.
    """
    record_path = SharedPath(spark, path) / COMPLETION_MARKER
    if (
        record_path.exists()
        and (record := json.loads(record_path.read_text()))["source"] == source
    ):
        logger.info("Reusing %s", path)
        return record
    store(build(), path)
    record = {"source": source, **metadata}
    record_path.commit_text(json.dumps(record))
    return record


class Scratch:
    """Context manager that stores a job's intermediate tables in the shared directory and deletes them on exit.

    Every scan of a scratch table returns the same rows in the same order, even after executor loss, and Spark plans
    queries using the table's actual size.
    """

    def __init__(self):
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.free(*self._folders)

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize a DataFrame as Parquet with the given writer options and read it back."""
        scratch_dir = get_shared_dir(rows.sparkSession).new_scratch_folder()
        with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            rows.write.options(**options).parquet(f"{scratch_dir}/rows")
        stored_df = rows.sparkSession.read.schema(rows.schema).parquet(
            f"{scratch_dir}/rows"
        )
        self._folders[stored_df] = scratch_dir
        return stored_df

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize a DataFrame that a lazy result reads, keeping it until :func:`freeing_scratch` or the app exits."""
    return (_job_scratch.get() or Scratch()).store(rows, **options)


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """Delete the tables materialized by a block or decorated job on exit. Its result must not depend on them."""
    with Scratch() as scratch:
        token = _job_scratch.set(scratch)
        try:
            yield
        finally:
            _job_scratch.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for repeated scans. Lost blocks are reloaded from a scratch table instead of recomputed."""
    with Scratch() as scratch:
        df = scratch.store(rows)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        # Too few files would leave cores idle on every scan. A single-file table is too small to need repartitioning.
        cached_df = (
            df.repartition(parallelism)
            if 1 < len(df.inputFiles()) < parallelism
            else df
        ).persist()
        try:
            yield cached_df
        finally:
            cached_df.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package's source once per application so Python workers can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        # A package imported from an archive was already distributed with the application's Python files.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        archive_path = (
            get_shared_dir(spark).new_scratch_folder() / f"{package_dir.name}.zip"
        )
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_path.files()[0].uri)
        _contexts_with_package.add(sc)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few Python rows, such as model coefficients."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
