"""Scratch storage for intermediate results, on the cluster's shared filesystem so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from dewline.filesystem import Folder

# Applies to the compressed Parquet size. The same rows can be 20 times larger in memory.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``. It lasts as long as the application or the current scope."""
    root = Folder(spark, _get_checkpoint_root(spark))
    scope = _scope.get()
    label = f"dewline-{label}"
    return root.path(
        scope.enter_context(root.temporary(label))
        if scope
        else root.make_temporary(label)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in long-running jobs.

    DataFrames built inside the block must not be used after it exits.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, truncating their lineage."""
    return _write_table(rows)[0]


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it if it fits the size limit. Larger tables use a shuffle join."""
    table, can_broadcast = materialize_and_check_size(rows)
    return broadcast(table) if can_broadcast else table


def materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return the result and whether it fits the broadcast size limit."""
    table, folder = _write_table(rows)
    return table, fits_broadcast_limit(folder.size())


def fits_broadcast_limit(parquet_bytes: int) -> bool:
    return parquet_bytes <= BROADCAST_LIMIT_BYTES


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_table(rows: DataFrame) -> tuple[DataFrame, Folder]:
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), Folder(spark, path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dewline-"))
    return sc.getCheckpointDir()
