"""Store intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folder = ContextVar("run_folder", default=f"starmart-{uuid.uuid4().hex}")
_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, the context's checkpoint folder is used. Only a session on a single
    machine may go without either; it gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if folder:
            return folder
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="starmart-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def stable_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a path for ``name`` in the shared folder that is stable within this run."""
    return files.join(shared_folder(spark), _run_folder.get(), name)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    return stable_scratch_path(spark, f"{label}-{uuid.uuid4().hex[:12]}")


def output_path(spark: SparkSession, target_dir: str | None, table: str) -> str:
    """Return the table's path under ``target_dir``, or a scratch path if no target is given."""
    return files.join(target_dir, table) if target_dir else scratch_path(spark, table)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder inside the ``with`` block, and delete it on exit.

    Any results that the block has not written elsewhere are lost.
    """
    name = f"starmart-{uuid.uuid4().hex}"
    token = _run_folder.set(name)
    try:
        yield
    finally:
        _run_folder.reset(token)
        files.remove_tree(spark, files.join(shared_folder(spark), name))


def materialize(
    df: DataFrame, label: str = "step", compression: str | None = None
) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the shared folder and reading it back.

    Like a reliable checkpoint, this truncates the lineage and survives executor loss. It also
    allows downstream column pruning and gives Spark accurate size statistics for join planning.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
