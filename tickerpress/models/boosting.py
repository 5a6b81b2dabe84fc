"""Train one boosted-tree classifier per group, scaling from thousands of short series to a few very long ones.

Group sizes determine the training strategy. Groups within ``spark.tickerpress.maxFitCells`` are each fitted in a
single task, all in the same stage. Larger groups stay distributed and are trained together, with one Spark aggregation
of gradient histograms per tree level. The sums are exact, so both strategies produce the same model regardless of row
order or partitioning. Training is deterministic.
"""

import pickle
from collections.abc import Callable, Container, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpress.arrays import vectors_to_matrix
from tickerpress.functions.numbers import binarize
from tickerpress.functions.vectors import names_array_literal
from tickerpress.models.trees import (
    BLOCK_ROWS,
    NODE,
    Block,
    BoostingSettings,
    LocalRows,
    add_trees,
    grow_trees,
    probability,
)
from tickerpress.operators.ordering import running_totals
from tickerpress.operators.ranking import with_rank
from tickerpress.operators.reshape import assemble_features
from tickerpress.operators.skew import SALT, salt_hot_keys
from tickerpress.operators.splits import FIT, VALIDATION, group_sizes
from tickerpress.scratch import materialize
from tickerpress.session import compute_partitions, max_fit_cells, max_group_rows

_MODEL_SCHEMA = (
    "group string, best_round int, fit_errors array<double>, validation_errors array<double>, nodes array<"
    "struct<feature: int, threshold: double, missing_left: boolean, value: double, gain: double, cover: double>>"
)

# Distributed training checkpoints row margins at this interval. Each pass reapplies the trees added since then.
_PASSES_PER_CHECKPOINT = 20


def _downcast_if_lossless(features: np.ndarray) -> np.ndarray:
    """Downcast the features to float32 if no precision is lost, as is the case for embeddings."""
    with np.errstate(over="ignore"):
        downcast = features.astype(np.float32)
    return downcast if np.array_equal(downcast, features, equal_nan=True) else features


def _training_arrays(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return copies of the features, labels and ``is_fit`` mask. A view would keep the whole batch in memory."""
    label, is_fit = (
        rows[name].to_numpy(zero_copy_only=False).copy() for name in ("label", "is_fit")
    )
    return (
        _downcast_if_lossless(vectors_to_matrix(rows["features"], missing=np.nan)),
        label,
        is_fit,
    )


def _model_row(group: str, trees: Sequence[np.ndarray], errors: np.ndarray) -> pa.Table:
    nodes = np.concatenate(trees)
    node_structs = pa.StructArray.from_arrays(
        [pa.array(nodes[name].copy()) for name in NODE.names], NODE.names
    )
    return pa.table(
        {
            "group": pa.array([group], pa.string()),
            "best_round": pa.array([len(trees)], pa.int32()),
            "fit_errors": pa.array([errors[:, 0].tolist()], pa.list_(pa.float64())),
            "validation_errors": pa.array(
                [errors[:, 1].tolist()], pa.list_(pa.float64())
            ),
            "nodes": pa.ListArray.from_arrays([0, len(nodes)], node_structs),
        }
    )


def _train_in_lockstep(
    trainers: dict[str, Generator], compute_stats: Callable[[dict], dict]
) -> dict[str, tuple]:
    """Run each group's :func:`grow_trees` to completion. One ``compute_stats`` call serves all active groups."""
    requests = {group: next(trainer) for group, trainer in trainers.items()}
    results = {}
    while requests:
        for group, stats in compute_stats(requests).items():
            try:
                requests[group] = trainers[group].send(stats)
            except StopIteration as stop:
                results[group] = stop.value
                del requests[group]
    return results


def _compute_level_stats(
    rows: LocalRows | Block,
    trees: Sequence[np.ndarray],
    current_tree: np.ndarray,
    level: int,
) -> tuple:
    return rows.histogram(trees, current_tree, level), (
        np.zeros((2, 2)) if level else rows.mistakes(trees)
    )


def fit_trees(
    rows: LocalRows, settings: BoostingSettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run :func:`grow_trees` on in-memory rows and return the trees and error rates."""
    return _train_in_lockstep(
        {"": grow_trees(rows.edges, settings)},
        lambda requests: {"": _compute_level_stats(rows, *requests[""])},
    )[""]


def _fit_in_task(
    group: str, batches: Iterator[pa.RecordBatch], settings: BoostingSettings
) -> pa.Table:
    """Fit one group, releasing batches as they are read so that training holds only one copy of the rows."""
    arrays = [np.concatenate(parts) for parts in zip(*map(_training_arrays, batches))]
    return _model_row(group, *fit_trees(LocalRows(*arrays, settings.bins), settings))


def _pack(group: str, block: Block) -> pa.RecordBatch:
    return pa.record_batch(
        {"group": [group], "block": pa.array([pickle.dumps(vars(block))], pa.binary())}
    )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], groups: Container[str]
) -> Iterator[tuple[str, Block]]:
    for batch in batches:
        for group, serialized in zip(batch["group"].to_pylist(), batch["block"]):
            if group in groups:
                yield group, Block(**pickle.loads(serialized.as_buffer()))


def _distributed_quantile_edges(
    rows: DataFrame, groups: Iterable[str], width: int, bins: int
) -> dict[str, np.ndarray]:
    """Compute :func:`quantile_edges` for groups too large for one task, via one distributed sort of distinct values."""
    values = rows.where("is_fit").select(
        "group", F.posexplode("features").alias("feature", "value")
    )
    counts = (
        values.where(F.abs("value") < np.inf)
        .groupBy("group", "feature", "value")
        .agg(F.count("*").alias("n"))
    )
    cumulative_counts = running_totals(counts, ["group", "feature"], ["value"], ["n"])
    start_bin = F.expr(f"(n_so_far - n) * {bins} div n_total")
    end_bin = F.expr(f"n_so_far * {bins} div n_total")
    cut_points = cumulative_counts.where(start_bin < end_bin).select(
        "group", "feature", "value", start_bin, end_bin
    )
    edges = {group: np.zeros((width, bins)) for group in groups}
    for group, feature, value, start, end in cut_points.collect():
        edges[group][feature, start:end] = value
    return edges


class _DistributedRows:
    """Checkpointed shards of training rows for all large groups, aggregated together once per tree level."""

    def __init__(
        self, rows: DataFrame, row_counts: dict[str, int], width: int, bins: int
    ):
        num_shards = -(-sum(row_counts.values()) // max_group_rows(rows.sparkSession))
        # Range partitioning puts few groups in each shard, which limits the number of histograms per task.
        rows = materialize(
            rows.repartitionByRange(num_shards, "group", F.xxhash64("features"))
        )
        self.edges = edges = _distributed_quantile_edges(rows, row_counts, width, bins)

        def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group in batch["group"].unique().to_pylist():
                    group_rows = batch.filter(pc.equal(batch["group"], group))
                    yield _pack(
                        group, Block.of(*_training_arrays(group_rows), edges[group])
                    )

        self._shards, self._passes = rows, 0
        self._rewrite(bin_features)

    def _rewrite(
        self, transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    ) -> None:
        shards = materialize(
            self._shards.mapInArrow(transform, "group string, block binary")
        )
        self.release()
        self._shards = shards.persist()

    def release(self) -> None:
        self._shards.unpersist()

    def sums(self, requests: dict[str, tuple]) -> dict[str, tuple]:
        """Aggregate each group's histogram and error counts for its ``(trees, current_tree, level)`` request."""

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _pack(group, block.catch_up(requests[group][0]))
                for group, block in _deserialize_blocks(batches, requests)
            )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for group, block in _deserialize_blocks(batches, requests):
                totals[group] = totals.get(group, 0) + np.append(
                    *_compute_level_stats(block, *requests[group])
                ).astype(np.int64)
            for group, total in totals.items():
                cells = np.flatnonzero(total)
                yield pa.record_batch(
                    {
                        "group": pa.repeat(group, len(cells)),
                        "cell": cells,
                        "amount": total[cells],
                    }
                )

        self._passes += 1
        if self._passes % _PASSES_PER_CHECKPOINT == 0:
            self._rewrite(update_margins)
        partial_sums = self._shards.mapInArrow(
            compute_partial_sums, "group string, cell bigint, amount bigint"
        )
        aggregated = (
            partial_sums.groupBy("group", "cell")
            .agg(F.sum("amount").alias("amount"))
            .toArrow()
        )

        def extract_group_stats(
            group: str, level: int
        ) -> tuple[np.ndarray, np.ndarray]:
            group_sums, (width, bins) = (
                aggregated.filter(pc.equal(aggregated["group"], group)),
                self.edges[group].shape,
            )
            total = np.zeros(2 * 2**level * width * (bins + 1) + 4)
            total[group_sums["cell"].to_numpy()] = group_sums["amount"].to_numpy()
            return total[:-4].reshape(2, -1, width, bins + 1), total[-4:].reshape(2, 2)

        return {
            group: extract_group_stats(group, level)
            for group, (_, _, level) in requests.items()
        }


def _score_shard(rows: pa.Table, model: pa.Table) -> pa.Table:
    """Convert and score one shard of a group's rows, block by block. Rows without a model are dropped."""
    if not len(rows) or not len(model):
        rows, margin = rows.slice(0, 0), np.empty(0)
    else:
        node_structs = model["nodes"][0].values
        nodes = np.empty(len(node_structs), NODE)
        for name in NODE.names:
            nodes[name] = node_structs.field(name).to_numpy(zero_copy_only=False)
        trees = np.split(nodes, model["best_round"][0].as_py())
        offsets = range(0, len(rows), BLOCK_ROWS)
        blocks = (
            vectors_to_matrix(
                rows["features"].slice(offset, BLOCK_ROWS), missing=np.nan
            )
            for offset in offsets
        )
        margin = np.concatenate(
            [add_trees(np.zeros(len(block)), trees, block) for block in blocks]
        )
    return rows.drop_columns(["features", SALT]).append_column(
        "up_probability", pa.array(probability(margin))
    )


@dataclass(frozen=True)
class BoostedModels:
    """Fitted models returned by :func:`fit_boosted`, stored in ``table`` with one row per group."""

    by: str
    features: Sequence[str]
    table: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace the features with the group model's ``up_probability`` and ``predicted`` (1 if above 0.5)."""
        vectors = assemble_features(rows, self.features)
        shards, models = salt_hot_keys(
            vectors, self.table.select(self.by, "best_round", "nodes"), [self.by]
        )
        schema = (
            vectors.drop("features")
            .withColumn("up_probability", F.lit(None).cast("double"))
            .schema
        )
        scored = (
            shards.groupBy(self.by, SALT)
            .cogroup(models.groupBy(self.by, SALT))
            .applyInArrow(_score_shard, schema)
        )
        return scored.withColumn("predicted", binarize("up_probability", 0.5))

    def best_rounds(self) -> DataFrame:
        """Return the number of trees retained in each model."""
        return self.table.select(self.by, "best_round")

    def stopping_curve(self) -> DataFrame:
        """Return the error rates after each boosting round of an early-stopped fit, flagging the best round."""
        rounds = self.table.select(
            "*", F.posexplode("fit_errors").alias("earlier_rounds", "fit_error")
        )
        round_no = F.col("earlier_rounds") + 1
        return rounds.select(
            self.by,
            round_no.alias("round_no"),
            "fit_error",
            F.element_at("validation_errors", round_no).alias("validation_error"),
            (round_no == F.col("best_round")).alias("is_best"),
        )

    def importance(self) -> DataFrame:
        """Return each used feature's share of its model's gain, cover and split count, ranked by gain."""
        splits = self.table.select(self.by, F.inline("nodes")).where(
            F.col("feature") >= 0
        )
        totals = splits.groupBy(self.by, "feature").agg(
            F.sum("gain").alias("gain"),
            F.sum("cover").alias("cover"),
            F.count("*").alias("frequency"),
        )
        model_window = Window.partitionBy(self.by)
        shares = totals.select(
            self.by,
            F.get(names_array_literal(self.features), F.col("feature")).alias(
                "feature"
            ),
            *(
                (F.col(name) / F.sum(name).over(model_window)).alias(name)
                for name in ("gain", "cover", "frequency")
            ),
        )
        return with_rank(shares, "gain", [self.by]).withColumn(
            "in_top_five", F.col("place") <= 5
        )


def mean_importance(importance: DataFrame) -> DataFrame:
    """Rank features by their mean gain across the models that use them."""
    means = importance.groupBy("feature").agg(
        F.count("*").alias("n_companies"), F.avg("gain").alias("mean_gain")
    )
    return with_rank(means, "mean_gain")


def fit_boosted(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
    by: str = "symbol",
    validate_on: str = VALIDATION,
) -> BoostedModels:
    """Fit one classifier per group to the 0/1 ``label``. Features may contain missing values.

    Trees are trained only on rows whose ``row_use`` is ``fit``; early stopping uses the ``validate_on`` split.
    ``rows`` is read more than once, so materialize it if it is expensive to recompute.
    """
    spark = rows.sparkSession
    training = assemble_features(
        rows.where(F.col("row_use").isin(FIT, validate_on)), features
    ).select(
        F.col(by).alias("group"),
        "features",
        F.col(label).alias("label"),
        (F.col("row_use") == FIT).alias("is_fit"),
    )
    oversized = group_sizes(training, "group").where(
        F.col("n_rows") * len(features) > max_fit_cells(spark)
    )
    large_groups = dict(map(tuple, oversized.collect()))
    is_large = F.col("group").isin(*large_groups)

    def fit_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _fit_in_task(key[0].as_py(), batches, settings).to_batches()

    # Range partitioning balances tasks by row count. With few groups, hashing could put several in the same task.
    small_group_rows = training.where(~is_large).repartitionByRange(
        2 * compute_partitions(spark), "group"
    )
    models = small_group_rows.groupBy("group").applyInArrow(fit_group, _MODEL_SCHEMA)
    if large_groups:
        distributed = _DistributedRows(
            training.where(is_large), large_groups, len(features), settings.bins
        )
        try:
            fitted = _train_in_lockstep(
                {
                    group: grow_trees(distributed.edges[group], settings)
                    for group in large_groups
                },
                distributed.sums,
            )
        finally:
            distributed.release()
        model_rows = pa.concat_tables(
            _model_row(group, *result) for group, result in fitted.items()
        )
        models = models.unionByName(spark.createDataFrame(model_rows, _MODEL_SCHEMA))
    return BoostedModels(
        by, features, materialize(models.withColumnRenamed("group", by))
    )
