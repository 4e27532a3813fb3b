"""Persist intermediate results to shared storage so they survive executor loss."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlens.runtime.files import FileSystems, join_path
from wardlens.runtime.session import with_options

_SETUP_LOCK = threading.Lock()
_APP_FOLDER_NAME = f"wardlens-{uuid.uuid4().hex}"
_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a session on a single machine may go without one; it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            folder = configured_folder or _get_local_temp_folder(sc.master)
            sc.setCheckpointDir(folder)
    return configured_folder or sc.getCheckpointDir()


def _get_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    folder = tempfile.TemporaryDirectory(prefix="wardlens-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage.

    It is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is no scope.
    """
    return join_path(
        _SCOPE.get() or _get_application_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this process's subfolder of the checkpoint folder. It is deleted on exit."""
    app_folder = join_path(ensure_checkpoint_folder(spark), _APP_FOLDER_NAME)
    fs, hadoop_path = FileSystems(spark).locate(app_folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return app_folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so they do not accumulate in a long-running stream."""
    scope_folder = scratch_path(spark, "scope")
    token = _SCOPE.set(scope_folder)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        fs, hadoop_path = FileSystems(spark).locate(scope_folder)
        fs.delete(hadoop_path, True)


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path of ``name`` under ``out_dir``, which defaults to a new scratch folder."""
    return join_path(out_dir or scratch_path(spark, "outputs"), name)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` on the executors for the duration of the context. Lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` so its rows, row order and partitioning stay fixed."""
    ensure_checkpoint_folder(table.sparkSession)
    return table.checkpoint()


def materialize(table: DataFrame) -> DataFrame:
    """Materialize ``table`` as Parquet. Unlike ``checkpoint_table``, this enables pruning and size statistics."""
    path = scratch_path(table.sparkSession, "table")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize_and_release_shuffle(table: DataFrame) -> DataFrame:
    """Run ``materialize`` and have Spark delete the shuffle files without waiting for garbage collection."""
    with with_options(
        table.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(table)
