"""Spark session setup, checkpointing and concurrent execution of independent actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripweave.errors import SetupError

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# None of these settings affect results; every job also runs in a caller-provided session.
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lookups such as excluded persons are a few percent of the rows, so prefer shuffled hash joins to sort-merge joins.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketch aggregations have hundreds of groups, which would otherwise trigger the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Streaming state is retained for the whole fieldwork period and grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their generated code, and compile it faster without a class loader per session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults, which `config` and spark-submit settings override."""
    config = dict(config or {})
    # Settings from spark-submit are only visible once Python is connected to the JVM.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((SPARK_CONFIG | config).items()))
    )
    merged_config = SPARK_CONFIG | dict(SparkConf().getAll()) | config
    builder = SparkSession.builder.config(map=merged_config).appName("tripweave")
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The checkpoint folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_folder(sc.master))
        return configured_dir or sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if master.partition("[")[0] not in ("local", "local-cluster"):
        raise SetupError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="tripweave-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/tripweave-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared checkpoint folder, so that it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if there are fewer partitions than cores, to parallelise expensive work on small tables."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
