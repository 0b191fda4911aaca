"""Helpers for persisting intermediate results so they survive executor loss, and for sizing partitions."""

import io
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, monotonically_increasing_id, when, xxhash64

from skyledger.sources import files

SMALL_INPUT_BYTES_PER_CORE = 32 * 1024 * 1024
MOST_BROADCAST_KEYS = 1_000_000
# A forecast takes about 17 bytes in Parquet and over 200 in a sort, so this is about a million rows.
STORED_BYTES_PER_TASK = 16 * 1024 * 1024
ROWS_PER_TASK = 500_000
SAMPLED_ROWS_PER_TASK = 200

_shipped_app_ids: set[str] = set()
_ship_package_lock = threading.Lock()
_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="skyledger-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/skyledger-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed.

    The modules are zipped into the shared folder and distributed once per application. This is a
    no-op if the package was submitted as an archive, since the executors already have it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_run_folder(spark)}.zip"
        files.create_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(files.to_uri(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read the result back.

    Unlike a checkpoint, the result supports column pruning and its task count depends on its size.
    """
    folder = new_run_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores.

    Returns the results in order. Waits for all steps before raising the first error, so none is still
    writing when the job is restarted. Steps inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most `MOST_BROADCAST_KEYS` rows.

    Adaptive execution would also switch to a broadcast join, but only after shuffling the other side.
    """
    return broadcast(keys) if keys.count() <= MOST_BROADCAST_KEYS else keys


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` (total file size for a scan) without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_task_count(spark: SparkSession, small: bool) -> int:
    """Return a fixed task count for a stage whose shuffle size understates its compute cost."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if small
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def scale_partitions_for_scan(scan_df: DataFrame) -> DataFrame:
    """Scale the session's scan and shuffle partition counts to `scan_df`, and return it unchanged.

    With a fixed partition count, memory per task would grow with the table. Both settings are only
    ever increased, and are not restored because Spark reads them at execution time. They cannot split
    a Parquet row group, so also use `repartition_large_scan` before sorting or hashing a full scan.
    """
    spark = scan_df.sparkSession
    num_partitions = math.ceil(estimate_size_bytes(scan_df) / STORED_BYTES_PER_TASK)
    for conf_key in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"):
        if num_partitions > int(
            spark.conf.get(conf_key) or spark.sparkContext.defaultParallelism
        ):
            spark.conf.set(conf_key, num_partitions)
    return scan_df


def repartition_large_scan(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large scan by `keys` to about `ROWS_PER_TASK` rows per task, regardless of row groups.

    This shuffle replaces the one required by a window or aggregation whose keys include `keys`, so
    the scan tasks do no sorting or hashing. Skewed keys, which exceed the target partition size, are
    salted across all partitions; Spark then partially aggregates them and shuffles the result again.

    Key sampling affects only the partitioning, never the rows returned. The salt depends on row
    position, so `scan_df` must be a direct file scan, which a retried task reads in the same order.
    """
    if estimate_size_bytes(scan_df) <= STORED_BYTES_PER_TASK:
        return scan_df
    key_hash = xxhash64(*keys)
    samples_per_task = min(SAMPLED_ROWS_PER_TASK, ROWS_PER_TASK)
    key_counts_df = (
        scan_df.select(key_hash.alias("key"))
        .sample(samples_per_task / ROWS_PER_TASK, seed=0)
        .groupBy("key")
        .count()
    )
    # Safe to collect: there are fewer skewed keys than partitions.
    sample_count, skewed_keys = key_counts_df.selectExpr(
        "sum(count)", f"collect_list(key) FILTER (WHERE count > {samples_per_task})"
    ).first()
    num_partitions = max(
        get_task_count(scan_df.sparkSession, small=True),
        math.ceil((sample_count or 0) / samples_per_task),
    )
    salt = (
        [when(key_hash.isin(skewed_keys), monotonically_increasing_id())]
        if skewed_keys
        else []
    )
    return scan_df.repartition(num_partitions, *keys, *salt)


def is_small(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough to process with one task per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(rows) < cores * SMALL_INPUT_BYTES_PER_CORE


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    A few megabytes of compressed JSON are scanned by one task but take many seconds to parse. Large
    inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    return (
        rows.repartition(get_task_count(rows.sparkSession, small=True))
        if is_small(rows)
        else rows
    )
