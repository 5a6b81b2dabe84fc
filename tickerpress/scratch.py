"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import re
import threading
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_OBSERVATION_SECONDS = 5

_local_folder: str | None = None


def use_local_folder(folder: str) -> None:
    """Name the folder for local sessions that were started without ``spark.checkpoint.dir``. The caller owns it."""
    global _local_folder
    _local_folder = folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then uses that of :func:`use_local_folder`, or one in its warehouse.
    """
    folder = (
        spark.conf.get(_CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(
            _local_folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared checkpoint folder."""
    return f"{get_shared_folder(spark)}/tickerpress/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint to avoid recomputing results that are read more than once."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_observed_metrics(observation: Observation) -> dict:
    """Return the metrics of a completed action, or an empty dict on timeout.

    The timeout is needed because Spark's listener bus can drop the metrics under load.
    """
    metrics = {}
    fetch_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    fetch_thread.start()
    fetch_thread.join(_OBSERVATION_SECONDS)
    return metrics


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the named aggregates, computed in the same pass where possible."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    observation = Observation()
    checkpointed = materialize(df.observe(observation, *agg_exprs))
    return (
        checkpointed,
        get_observed_metrics(observation)
        or checkpointed.agg(*agg_exprs).first().asDict(),
    )
