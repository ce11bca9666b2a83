"""Scratch tables for intermediate results on the cluster's shared storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. Unlike a cache, a scratch
table survives executor loss, supports column pruning and has a known size when Spark plans the next
join. Only folders that this module created during the current run are ever deleted.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from earshot.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# One row per row group, so writers buffer a single row and filtered scans read only matching rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": False,
    "parquet.statistics.truncate.length": 16,
}

_run_folders: dict[tuple[str, str | None], str] = {}
_cloned_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()
_run_folders_lock = threading.Lock()
_saved_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_lock = threading.Lock()
_active_scope_folder: ContextVar[str | None] = ContextVar(
    "working_data_folder", default=None
)


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path that is deleted when the active scope or application ends."""
    return f"{_get_current_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, rows_per_file: int = 0, **options: object) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, truncating its lineage.

    Set ``rows_per_file`` for very large rows to limit how many a writer buffers. ``options`` are
    passed to ``DataFrameWriter.save``, such as ``partitionBy`` or ``LARGE_ROW_WRITE_OPTIONS``.
    """
    return _write_and_read(
        df, new_scratch_folder(df.sparkSession), rows_per_file, **options
    )


def materialize_without_aqe(df: DataFrame, **options: object) -> DataFrame:
    """Materialize a long chain of shuffles with fixed partitioning and clean up the shuffle files.

    AQE cannot improve such a plan, but would re-plan the whole chain after every stage. It is
    disabled in a separate session so that the caller's other jobs are unaffected. That session also
    runs union branches as separate tasks and sends large rows to Python in small Arrow batches.
    """
    spark = df.sparkSession
    view_name = f"chain_{uuid.uuid4().hex}"
    if spark not in _cloned_sessions:
        cloned_session = spark.newSession()
        cloned_session.conf.set("spark.sql.adaptive.enabled", False)
        cloned_session.conf.set("spark.sql.unionOutputPartitioning", False)
        cloned_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
        cloned_session.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        _cloned_sessions[spark] = cloned_session
    df.createGlobalTempView(view_name)
    try:
        writer = _cloned_sessions[spark].table(f"global_temp.{view_name}").write
        writer.save(path := new_scratch_folder(spark), "parquet", **options)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column, **options: object
) -> tuple:
    """Materialize ``df`` and return it with each aggregate's value, observed during the write."""
    observation = Observation()
    metric_names = [f"figure_{i}" for i in range(len(aggregates))]
    observed = df.observe(
        observation, *[a.alias(n) for a, n in zip(aggregates, metric_names)]
    )
    materialized = materialize(observed, **options)
    metrics = observation.get
    return materialized, *[metrics[name] for name in metric_names]


@contextmanager
def working_data(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose scratch tables are deleted on exit, even after an error.

    Yields a function that materializes a result in the parent scope so that it outlives this one.
    """
    parent_path = _get_current_folder(spark)
    scope_folder = ManagedFolder(spark, parent_path)
    token = _active_scope_folder.set(scope_folder.path)
    try:
        yield lambda df: _write_and_read(df, f"{parent_path}/{uuid.uuid4().hex}")
    finally:
        _active_scope_folder.reset(token)
        scope_folder.remove()


def run_materialized_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, deleting each step's scratch tables once the next one completes.

    Every step must materialize its result. The last step's tables belong to the active scope.
    """
    spark, previous_folder = df.sparkSession, None
    for step in steps:
        folder = ManagedFolder(spark, _get_current_folder(spark))
        token = _active_scope_folder.set(folder.path)
        try:
            df = step(df)
        finally:
            _active_scope_folder.reset(token)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return df


def keeps_only_result(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to materialize its result eagerly and delete its intermediate tables."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with working_data(spark) as save_result:
            return save_result(query(spark, *args, **kwargs))

    return wrapper


@contextmanager
def shuffles_removed_after_use(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files after each action, not at garbage collection."""
    # Contexts can overlap across threads; the last one to exit restores the original setting.
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                _SHUFFLE_CLEANUP_SETTING, _saved_cleanup_settings[spark].pop()
            )


def get_fallback_folder(master: str) -> str:
    """Return the scratch location to use when none is configured. Only allowed in local mode."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_current_folder(spark: SparkSession) -> str:
    return _active_scope_folder.get() or _run_folder(spark)


def _write_and_read(
    df: DataFrame, path: str, rows_per_file: int = 0, **options: object
) -> DataFrame:
    df.write.option("maxRecordsPerFile", rows_per_file).save(path, "parquet", **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
    cache_key = (sc.applicationId, configured_path)
    with _run_folders_lock:
        if cache_key not in _run_folders:
            parent_path = (
                configured_path
                or sc.getCheckpointDir()
                or get_fallback_folder(sc.master)
            )
            folder = ManagedFolder(spark, parent_path)
            folder.remove_at_exit()
            _run_folders[cache_key] = folder.path
        return _run_folders[cache_key]
