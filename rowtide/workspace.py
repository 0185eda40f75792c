"""Scratch space on shared storage, plus file system, concurrency and session utilities for jobs."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar, copy_context

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 * 2**20
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_ups", default=None)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory configured in ``spark.checkpoint.dir``."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/rowtide-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, which truncates its lineage and survives executor loss.

    The upstream shuffle files are then no longer needed, so Spark is asked to clean them up immediately.
    """
    spark = df.sparkSession
    scratch_dir = new_folder(spark, "scratch")
    if (cleanup_stack := _cleanup_stack.get()) is not None:
        file_system, path = resolve_hadoop_path(spark, scratch_dir)
        cleanup_stack.callback(file_system.delete, path, True)
    with _temporary_conf_default(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.select("*").write.parquet(scratch_dir, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created within the block or decorated function."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently, since running small ones sequentially underutilizes the cluster."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for ``location``. Supports every URI scheme Spark can write to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def read_small_file(spark: SparkSession, location: str) -> str:
    """Read a text file from shared storage. Return an empty string if it is missing or being rewritten."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    try:
        with closing(file_system.open(path)) as input_stream:
            return input_stream.readAllBytes().decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return ""
        raise


def write_small_file(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to a file on shared storage, overwriting any existing content."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as output_stream:
        output_stream.write(text.encode())


def register_pickle_by_value(*module_names: str) -> None:
    """Serialize these modules' code with the tasks that use it, so executors don't need the library installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    with ExitStack() as cleanup_stack:
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
            cleanup_stack.callback(spark.conf.unset, setting)
        yield


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()
