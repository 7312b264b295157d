"""Utilities for directories, small files and intermediate tables on the cluster's shared file system."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "newsledger.scratchScope"


class Folder:
    """A directory accessible to all executors. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._new_path = getattr(jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(path)
        self._file_system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._file_system.makeQualified(root).toString()

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator["Folder"]:
        """Create a temporary directory on shared storage for intermediate files, and delete it on exit."""
        folder = cls(spark, new_scratch_path(spark, purpose))
        temp_path = folder._new_path(folder.path)
        folder._file_system.mkdirs(temp_path)
        try:
            yield folder
        finally:
            folder._file_system.delete(temp_path, True)

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._resolve(name))

    def make(self, name: str) -> None:
        self._file_system.mkdirs(self._resolve(name))

    def list(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory."""
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._resolve(name))
        )

    def rename(self, name: str, new_name: str) -> None:
        if not self._file_system.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._file_system.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()


class IterationCheckpointer:
    """Checkpoints loop iterations to a dedicated directory, deleting each checkpoint once the next is written."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = Folder(spark, new_scratch_path(spark, purpose))
        self.count = 0

    def written(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        result = written(rows, f"{self._folder.path}/step-{self.count}", **aggregates)
        if self.count:
            self._folder._file_system.delete(
                self._folder._resolve(f"step-{self.count - 1}"), True
            )
        self.count += 1
        return result


def observe_metrics(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an ``Observation`` that holds its ``aggregates`` once it is written."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def written(
    rows: DataFrame, path: str, partition_by: str | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a new ``path`` and read them back, to truncate lineage and tolerate executor loss.

    The ``aggregates`` are computed during the write and returned with the DataFrame.
    """
    observed_df, observation = observe_metrics(rows, aggregates)
    observed_df.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


def unique_name() -> str:
    return uuid.uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Store this thread's intermediate tables in a directory that is deleted on exit. Write results before exiting."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with Folder.temporary(spark, purpose) as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for intermediate files in the active ``scratch_scope``, or else in the shared directory."""
    shared_path = new_shared_path(spark, purpose)
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return f"{scope_dir}/{purpose}-{unique_name()}" if scope_dir else shared_path


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the cluster's shared directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        # In local mode all tasks run in-process, so the application's directory is sufficient. Spark deletes it on exit.
        shared_dir = Path(SparkFiles.getRootDirectory()).as_uri()
    return f"{shared_dir.rstrip('/')}/newsledger/{purpose}-{unique_name()}"
