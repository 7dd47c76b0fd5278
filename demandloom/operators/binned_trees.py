"""Fit tree ensembles on large tables by aggregating histograms over cached blocks of binned rows.

MLlib caches several objects per row and rewrites them in every boosting round. Here a row takes one
byte per feature plus three numbers. Each tree level needs at most one Spark job over all rows, and
the size of its result depends only on the model. All sums are integer-valued, so they are exact and
the model is independent of partitioning and row order.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasLabelCol
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod

# As in MLlib, bin edges are computed from a bounded sample. Training then uses all rows.
_ROWS_FOR_EDGES = 50_000
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 10_000_000
# Boosting blocks should fit in the CPU cache. Forest blocks need rows for thousands of nodes.
_BATCHES_PER_BLOCK = 12
_BATCHES_PER_FOREST_BLOCK = 100
_ROWS_PER_SLICE = 65_536
_ROUNDS_PER_REWRITE = 8
_MAX_DEPTH, _MAX_BINS = 8, 256
_MAX_PAIRED_BITS = 6
# PySpark's usual storage levels compress the blocks, so every pass would have to decompress them.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Totals are quantized to this many bits, leaving headroom in a double for bootstrap repeats.
_TOTAL_BITS = 48
# Lookup table of Poisson(1) samples, indexed by the top 16 bits of a hash.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2**16,
    np.arange(2**16) + 0.5,
).astype(np.uint8)
_WEIGHT, _SUM, _COUNT = range(3)


class _BinEncoding(NamedTuple):
    """Packs the bins of ``width`` features into one code, so they share one addition per row."""

    n_inputs: int
    bits: int

    @property
    def width(self) -> int:
        return 2 if self.bits <= _MAX_PAIRED_BITS else 1

    def encode(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        codes = np.zeros(
            (math.ceil(self.n_inputs / self.width), len(bins[0])), np.uint16
        )
        for feature_idx, feature_bins in enumerate(bins):
            codes[feature_idx // self.width] |= (
                feature_bins.astype(np.uint16) << feature_idx % self.width * self.bits
            )
        return codes

    def bins(
        self, codes: np.ndarray, feature_idx: int, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Decode one feature's bin indices for the given ``rows`` (all rows by default)."""
        group_codes = _take_rows(codes[feature_idx // self.width], rows)
        return (
            group_codes >> self.bits
            if feature_idx % self.width
            else group_codes & (2**self.bits - 1)
        )

    def by_input(self, sums_by_code: np.ndarray) -> np.ndarray:
        """Convert sums indexed by (..., feature group, code) to sums by (..., feature, bin)."""
        if self.width == 1:
            return sums_by_code
        pairs = sums_by_code.reshape(-1, 2**self.bits, 2**self.bits)
        sums = np.stack(
            [np.einsum("phl->pl", pairs), np.einsum("phl->ph", pairs)], axis=1
        )
        return sums.reshape(*sums_by_code.shape[:-2], -1, 2**self.bits)[
            ..., : self.n_inputs, :
        ]


class _RowBlock(NamedTuple):
    """A columnar block of training rows.

    ``codes`` has one row per feature group. ``lots`` holds the row hashes for bootstrap sampling.
    """

    coding: _BinEncoding
    codes: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    lots: np.ndarray | None

    def slices(self, rows: np.ndarray | None = None) -> Iterator[_RowBlock]:
        """Yield the given ``rows`` (all rows by default) in chunks that fit in the CPU cache."""
        for start in range(
            0, len(self.labels if rows is None else rows), _ROWS_PER_SLICE
        ):
            chunk = slice(start, start + _ROWS_PER_SLICE)
            selection = chunk if rows is None else rows[chunk]
            yield _RowBlock(
                self.coding, *[_take_rows(array, selection) for array in self[1:]]
            )


class _TreeLevel(NamedTuple):
    """The node splits at one tree depth.

    Rows whose bin exceeds a node's edge go right. A leaf's edge is the last bin, so all go left.
    """

    inputs: np.ndarray
    edges: np.ndarray
    right_is_lighter: np.ndarray


class _Tree(NamedTuple):
    levels: list[_TreeLevel]
    values: np.ndarray


class BinnedDataset(NamedTuple):
    """Training data that is binned once and partitioned evenly across the training tasks."""

    parts: RDD
    coding: _BinEncoding
    thresholds: np.ndarray
    draw: _RowBlock


class TreeEnsembleModel(
    Model, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a ``prediction`` for the ``features`` vector by summing each tree's leaf value."""

    trees = Param(
        Params._dummy(), "trees", "each tree's inputs, thresholds and leaves, by level"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [
            [np.array(field) for field in tree]
            for tree in self.getOrDefault(self.trees)
        ]

        def predict(features: pa.Array) -> pa.Array:
            values = features.flatten().to_numpy()
            total = np.zeros(len(features))
            row_offsets = features.offsets.to_numpy()[:-1] - features.offsets[0].as_py()
            for split_features, thresholds, leaf_values in trees:
                nodes = np.zeros(len(features), np.intp)
                for _ in range(len(split_features).bit_length()):
                    nodes = (
                        2 * nodes
                        + 1
                        + (
                            values[row_offsets + split_features[nodes]]
                            > thresholds[nodes]
                        )
                    )
                total += leaf_values[nodes - len(split_features)]
            return pa.array(total)

        prediction = arrow_udf(predict, "double")(vector_to_array(col("features")))
        return dataset.withColumn("prediction", prediction)


def can_fit_binned(estimator: Estimator) -> bool:
    """Return whether ``fit_binned`` supports all of the estimator's settings."""
    if type(estimator) is GBTRegressor:
        if estimator.getLossType() != "squared" or estimator.isSet(
            "validationIndicatorCol"
        ):
            return False
    elif type(estimator) is not RandomForestRegressor:
        return False
    return (
        estimator.getFeatureSubsetStrategy() == "all"
        and estimator.getSubsamplingRate() == 1
        and estimator.getMinWeightFractionPerNode() == estimator.getMinInfoGain() == 0
        and 1 <= estimator.getMaxDepth() <= _MAX_DEPTH
        and estimator.getMaxBins() <= _MAX_BINS
    )


def is_in_binning_sample(lot: Column, rows: int) -> Column:
    """Return whether a row is in the bounded sample used to compute bin edges.

    ``lot`` is the row's hash and ``rows`` is the table's row count.
    """
    return pmod(lot, lit(math.ceil(rows / _ROWS_FOR_EDGES))) == 0


def bin_rows(
    examples: DataFrame,
    rows: int,
    estimators: Sequence[Estimator],
    candidates: DataFrame,
) -> BinnedDataset:
    """Bin ``examples`` in one pass, for estimators with the same ``maxBins``.

    ``examples`` must have a ``features`` array, the estimators' label columns, a float ``weight``
    and an integer row hash ``lot``; ``rows`` is its row count. ``candidates`` is any subset of it
    that contains all rows selected by ``is_in_binning_sample``.
    """
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(rows / _MAX_ROWS_PER_TASK / n_cores)
    n_partitions = min(math.ceil(rows / _MIN_ROWS_PER_TASK), n_waves * n_cores)
    n_bins = estimators[0].getMaxBins()
    sample_features, weights = _collect_binning_sample(candidates, rows)
    thresholds = _compute_bin_edges(sample_features, weights, n_bins)
    coding = _BinEncoding(len(thresholds), (n_bins - 1).bit_length())
    numeric_cols = sorted(
        {name for estimator in estimators for name in _numbers(estimator)}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(-1, len(thresholds))
            codes = coding.encode([*map(_assign_bins, values.T.copy(), thresholds)])
            arrays = {
                "codes": codes,
                **{name: batch[name].to_numpy() for name in numeric_cols},
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    label_casts = {
        est.getLabelCol(): col(est.getLabelCol()).cast("double") for est in estimators
    }
    typed_examples = examples.withColumns(label_casts).select("features", *numeric_cols)
    packed = typed_examples.mapInArrow(
        encode_batches, ", ".join(f"{name} binary" for name in ("codes", *numeric_cols))
    )
    sample_codes = coding.encode([*map(_assign_bins, sample_features, thresholds)])
    sample = _RowBlock(coding, sample_codes, np.zeros(len(weights)), weights, None)
    return BinnedDataset(
        packed.repartition(n_partitions).rdd, coding, thresholds, sample
    )


def fit_binned(
    examples: BinnedDataset | DataFrame, estimator: GBTRegressor | RandomForestRegressor
) -> TreeEnsembleModel:
    """Fit a tree ensemble on all rows, using the estimator's hyperparameters.

    ``examples`` is either the result of ``bin_rows`` or a materialized DataFrame that it accepts.
    """
    if isinstance(examples, DataFrame):
        examples = bin_rows(examples, examples.count(), [estimator], examples)

    def serialize_tree(tree: _Tree) -> list[list]:
        split_features, edges, _ = map(np.concatenate, zip(*tree.levels))
        return [
            split_features.tolist(),
            examples.thresholds[split_features, edges].tolist(),
            tree.values.tolist(),
        ]

    is_forest = isinstance(estimator, RandomForestRegressor)
    batches_per_block = _BATCHES_PER_FOREST_BLOCK if is_forest else _BATCHES_PER_BLOCK
    batches = examples.parts.map(itemgetter("codes", *_numbers(estimator)))
    blocks = batches.mapPartitions(
        partial(_unpack_blocks, examples.coding, batches_per_block)
    )
    trees = (
        _fit_random_forest(blocks, estimator)
        if is_forest
        else _fit_boosted_trees(blocks, estimator, examples.draw)
    )
    model = TreeEnsembleModel()
    model.set(model.labelCol, estimator.getLabelCol())
    model.set(model.trees, [*map(serialize_tree, trees)])
    return model


def _numbers(estimator: Estimator) -> list[str]:
    """Return the numeric columns that an estimator needs in addition to the features."""
    is_bagged = (
        isinstance(estimator, RandomForestRegressor) and estimator.getBootstrap()
    )
    return [estimator.getLabelCol(), "weight", *["lot"] * is_bagged]


def _collect_binning_sample(
    candidates: DataFrame, rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the binning sample's values, indexed by (feature, row), and its row weights."""
    sample = candidates.filter(is_in_binning_sample(col("lot"), rows))
    sample = sample.select("lot", "features", "weight").toArrow().sort_by("lot")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
        .T
    )
    return features, sample["weight"].to_numpy()


def _compute_bin_edges(
    features: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute each feature's upper bin edges so that its bins have roughly equal weight."""
    thresholds = np.full((len(features), n_bins), np.finfo(float).max)
    for edges, values in zip(thresholds, features):
        distinct, inverse = np.unique(values, return_inverse=True)
        cuts = np.arange(len(distinct) - 1)
        if len(distinct) > n_bins:
            cumulative_weights = np.cumsum(np.bincount(inverse, weights))
            quantile_targets = cumulative_weights[-1] * np.arange(1, n_bins) / n_bins
            cuts = np.unique(
                np.searchsorted(cumulative_weights, quantile_targets).clip(max=cuts[-1])
            )
        edges[: len(cuts)] = distinct[cuts] / 2 + distinct[cuts + 1] / 2
    return thresholds


def _assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index. With so few edges, a full scan beats a binary search."""
    return (
        len(edges)
        - 1
        - (values <= edges[:-1, None]).view(np.uint8).sum(0, dtype=np.uint8)
    )


def _unpack_blocks(
    coding: _BinEncoding, batches: int, packed: Iterable[tuple]
) -> Iterator[_RowBlock]:
    packed = iter(packed)
    while block_batches := [*islice(packed, batches)]:
        codes, labels, weights, *row_hashes = zip(*block_batches)
        labels = [np.frombuffer(buffer, np.float64) for buffer in labels]
        codes = [np.frombuffer(buffer, np.uint16) for buffer in codes]
        yield _RowBlock(
            coding,
            np.hstack(
                [
                    batch_codes.reshape(-1, len(y))
                    for batch_codes, y in zip(codes, labels)
                ]
            ),
            np.concatenate(labels),
            np.frombuffer(b"".join(weights), np.float32),
            np.frombuffer(b"".join(row_hashes[0]), np.uint32) if row_hashes else None,
        )


def _fit_random_forest(blocks: RDD, forest: RandomForestRegressor) -> list[_Tree]:
    blocks.persist(_STORAGE_LEVEL)
    try:
        trees, _ = _grow_trees(
            blocks, [], forest, forest.getNumTrees(), *_compute_sum_bounds(blocks)
        )
    finally:
        blocks.unpersist()
    return [tree._replace(values=tree.values / len(trees)) for tree in trees]


def _fit_boosted_trees(
    blocks: RDD, booster: GBTRegressor, sample: _RowBlock
) -> list[_Tree]:
    """Fit each tree to the residuals of the previous trees.

    The cached labels are only replaced with the current residuals every few rounds.
    """
    trees, pending_trees, root_histograms, predicted_split = [], [], None, None
    blocks.persist(_STORAGE_LEVEL)
    try:
        weight_bound, label_bound = _compute_sum_bounds(blocks)
        while len(trees) < booster.getMaxIter():
            if len(pending_trees) == _ROUNDS_PER_REWRITE:
                stale_blocks, blocks = blocks, blocks.map(
                    partial(_with_residuals, trees=pending_trees)
                )
                (weight_bound, label_bound), pending_trees = (
                    _compute_sum_bounds(blocks.persist(_STORAGE_LEVEL)),
                    [],
                )
                stale_blocks.unpersist()
            residual_bound = label_bound + weight_bound * sum(
                np.abs(tree.values).max() for tree in pending_trees
            )
            (tree,), root_histograms = _grow_trees(
                blocks,
                pending_trees,
                booster,
                1,
                weight_bound,
                residual_bound,
                root_histograms,
                predicted_split,
            )
            # The first tree has weight 1. Later trees follow the gradient, twice the residual.
            tree_weight = 2 * booster.getStepSize() if trees else 1.0
            trees.append(tree._replace(values=tree_weight * tree.values))
            pending_trees = [*pending_trees, trees[-1]]
            predicted_split = _likely_split(
                root_histograms, trees[-1], sample, booster.getMinInstancesPerNode()
            )
    finally:
        blocks.unpersist()
    return trees


def _likely_split(
    root_histograms: np.ndarray, tree: _Tree, sample: _RowBlock, min_instances: int
) -> _TreeLevel:
    """Predict the next tree's root split.

    Assumes that ``tree`` changes the mean residual in each root bin as it does in ``sample``.
    """
    expected = root_histograms.copy()
    deltas = _compute_residuals(sample, [tree]) * sample.weights
    for feature_idx, sums in enumerate(expected[0, _SUM]):
        bins = sample.coding.bins(sample.codes, feature_idx).astype(np.intp)
        bin_deltas, bin_weights = (
            np.bincount(bins, values, len(sums)) for values in (deltas, sample.weights)
        )
        sums += (
            root_histograms[0, _WEIGHT, feature_idx]
            * bin_deltas
            / np.where(bin_weights > 0, bin_weights, 1)
        )
    return _find_best_splits(expected, min_instances)[0]


def _compute_sum_bounds(blocks: RDD) -> tuple[float, float]:
    """Return order-independent upper bounds on the sums of weights and weighted absolute labels."""

    def count_exponents(block: _RowBlock) -> np.ndarray:
        magnitudes = np.stack([block.weights, np.abs(block.labels) * block.weights])
        return np.stack(
            [
                np.bincount(values.view(np.int64) >> 52, minlength=2048)
                for values in magnitudes
            ]
        )

    weight_bound, label_bound = np.ldexp(
        blocks.map(count_exponents).reduce(np.add), np.arange(2048) - 1022
    ).sum(1)
    return weight_bound, label_bound


def _grow_trees(
    blocks: RDD,
    earlier: list[_Tree],
    estimator: Estimator,
    n_trees: int,
    weight: float,
    residual_bound: float,
    root_histograms: np.ndarray | None = None,
    predicted_split: _TreeLevel | None = None,
) -> tuple[list[_Tree], np.ndarray]:
    """Grow trees level by level, and return them with the first tree's root histograms.

    Tasks aggregate only each node's smaller child; its sibling is derived by histogram subtraction.

    The root's weights and counts are the same in every boosting round, so they are reused if
    ``root_histograms`` is passed back with a ``predicted_split`` for the new root. The root's job
    then also speculatively aggregates the level below that split. The actual split is still chosen
    from all rows: a correct prediction saves a job, and a wrong one does not affect the result.
    """
    min_instances = estimator.getMinInstancesPerNode()
    n_bins = estimator.getMaxBins()
    units = [max(bound, 1e-290) / 2**_TOTAL_BITS for bound in (weight, residual_bound)]
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    factors = rng.integers(2**32, size=n_trees, dtype=np.uint32) | 1
    tree_levels = [[] for _ in range(n_trees)]
    histograms = {}
    values = [np.zeros(1)] * n_trees
    statistics = [_WEIGHT, _SUM, *[_COUNT] * (min_instances > 1)]
    for depth in range(estimator.getMaxDepth()):
        task = partial(
            _compute_histograms,
            earlier,
            tree_levels,
            factors,
            units,
            n_bins,
            statistics,
        )
        if predicted_split and depth == 0:
            task = partial(
                _compute_root_and_child_histograms,
                earlier,
                predicted_split,
                factors,
                units,
                n_bins,
                statistics,
            )
            residual_sums, child_histograms = np.split(
                blocks.map(task).reduce(np.add), [1], axis=1
            )
            aggregated = [
                (
                    0,
                    np.concatenate(
                        [
                            root_histograms[:, :_SUM],
                            residual_sums,
                            root_histograms[:, _COUNT:],
                        ],
                        axis=1,
                    ),
                )
            ]
        elif (
            predicted_split
            and depth == 1
            and np.array_equal(predicted_split, tree_levels[0][0])
        ):
            aggregated = [(0, child_histograms)]
        elif n_trees == 1:
            aggregated = [(0, blocks.mapPartitions(task).values().reduce(np.add))]
        else:
            n_partitions = min(n_trees, blocks.getNumPartitions())
            aggregated = (
                blocks.mapPartitions(task).reduceByKey(np.add, n_partitions).collect()
            )
        for tree, level_histograms in aggregated:
            if depth == tree == 0:
                root_histograms = level_histograms
            elif depth:
                children = np.stack(
                    [level_histograms, histograms[tree] - level_histograms], axis=1
                )
                needs_swap = tree_levels[tree][-1].right_is_lighter
                children[needs_swap] = children[needs_swap, ::-1]
                level_histograms = children.reshape(-1, *level_histograms.shape[1:])
            level, sums = _find_best_splits(level_histograms, min_instances)
            tree_levels[tree].append(level)
            histograms[tree] = (
                level_histograms
                if len(tree_levels[tree]) < estimator.getMaxDepth()
                else None
            )
            # A leaf's right child is empty and inherits the leaf's value.
            values[tree] = np.repeat(values[tree], 2)
            np.divide(
                sums[:, _SUM],
                sums[:, _WEIGHT],
                values[tree],
                where=sums[:, _WEIGHT] > 0,
            )
    scale = units[_SUM] / units[_WEIGHT]
    root_histograms[:, _SUM] *= scale
    return [
        _Tree(levels, means * scale) for levels, means in zip(tree_levels, values)
    ], root_histograms


def _compute_root_and_child_histograms(
    earlier: list[_Tree],
    split: _TreeLevel,
    factors: np.ndarray,
    units: Sequence[float],
    n_bins: int,
    statistics: Sequence[int],
    block: _RowBlock,
) -> np.ndarray:
    """Return a block's weighted residual sums at the root, then the smaller child's statistics."""
    _freeze_gc()
    residual_blocks = [_with_residuals(block, earlier)]
    ((_, root_histograms),) = _compute_histograms(
        [], [[]], factors, units, n_bins, [_SUM], residual_blocks
    )
    ((_, child_histograms),) = _compute_histograms(
        [], [[split]], factors, units, n_bins, statistics, residual_blocks
    )
    return np.concatenate([root_histograms, child_histograms], axis=1)


@cache
def _freeze_gc() -> None:
    """Freeze existing objects so the GC run after each short task skips all imported modules."""
    gc.freeze()


def _compute_histograms(
    earlier: list[_Tree],
    grown: list[list[_TreeLevel]],
    factors: np.ndarray,
    units: Sequence[float],
    n_bins: int,
    statistics: Sequence[int],
    blocks: Iterable[_RowBlock],
) -> Iterable[tuple[int, np.ndarray]]:
    """Compute (node, statistic, feature, bin) histograms for each tree's root or smaller leaves."""
    sums = None
    n_nodes = len(grown[0][-1].inputs) if grown[0] else 1
    splits = [
        [[*zip(*map(np.ndarray.tolist, level))] for level in levels]
        for levels in zip(*grown)
    ]
    roots = [(tree, 0) for tree in range(len(grown))]
    for block in blocks:
        if sums is None:
            sums = np.zeros(
                (len(grown), n_nodes, len(statistics), block.coding.n_inputs, n_bins)
            )
        for rows, parent_nodes in _iter_smaller_leaves(block, splits, roots):
            trees, nodes = np.array(parent_nodes).T
            leaf_sums = _node_sums(
                block, rows, earlier, factors[trees], units, statistics
            )
            sums[trees, nodes] += leaf_sums[..., :n_bins]
    return [] if sums is None else enumerate(sums)


def _iter_smaller_leaves(
    block: _RowBlock,
    splits: list,
    equivalent_nodes: list[tuple[int, int]],
    rows: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray | None, list[tuple[int, int]]]]:
    """Yield the row indices of each smaller leaf, with all (tree, node) parents that share it.

    ``splits`` is indexed by level, tree and node. ``equivalent_nodes`` are reached through the same
    splits, so they contain the same ``rows``. The larger the table, the more splits the trees
    share, and each shared split is evaluated only once.
    """
    if not splits:
        yield rows, equivalent_nodes
        return
    nodes_by_split = defaultdict(lambda: ([], []))
    for tree, node in equivalent_nodes:
        feature_idx, edge, right_is_lighter = splits[0][tree][node]
        if len(splits) == 1:
            nodes_by_split[feature_idx, edge][right_is_lighter].append((tree, node))
        else:
            for side, children in enumerate(nodes_by_split[feature_idx, edge]):
                children.append((tree, 2 * node + side))
    for (feature_idx, edge), branches in nodes_by_split.items():
        goes_right = block.coding.bins(block.codes, feature_idx, rows) > edge
        for mask, children in zip((~goes_right, goes_right), branches):
            if children and len(indices := np.flatnonzero(mask)):
                child_rows = indices if rows is None else rows.take(indices)
                yield from _iter_smaller_leaves(block, splits[1:], children, child_rows)


def _node_sums(
    block: _RowBlock,
    rows: np.ndarray | None,
    earlier: list[_Tree],
    factors: np.ndarray,
    units: Sequence[float],
    statistics: Sequence[int],
) -> np.ndarray:
    """Aggregate the given rows into histograms indexed by (tree, statistic, feature, bin).

    Each of ``factors`` is a hash multiplier that determines one tree's bootstrap sample.
    """
    n_codes = 2 ** (block.coding.bits * block.coding.width)
    # Pack a row's weighted residual and weight into one complex number, so one addition sums both.
    dtype = complex if _WEIGHT in statistics else float
    sums = np.zeros((len(factors), len(block.codes), n_codes), dtype)
    counts = np.zeros(sums.shape) if _COUNT in statistics else None
    for chunk in block.slices(rows):
        weights = np.ceil(chunk.weights.astype(float) / units[_WEIGHT])
        weighted_residuals = np.rint(
            _compute_residuals(chunk, earlier)
            * weights
            * (units[_WEIGHT] / units[_SUM])
        )
        # Always copy: ``add.at`` is many times slower on the dtype of an unpickled array.
        row_stats = weighted_residuals.astype(dtype)
        if dtype is complex:
            row_stats.imag = weights
        codes_by_group = [*chunk.codes.astype(np.intp)]
        for tree, factor in enumerate(factors):
            bootstrap_counts = (
                None
                if chunk.lots is None
                else _POISSON_LOOKUP.take(chunk.lots * factor >> 16)
            )
            sampled_stats = (
                row_stats if bootstrap_counts is None else row_stats * bootstrap_counts
            )
            for histogram, codes in zip(sums[tree], codes_by_group):
                np.add.at(histogram, codes, sampled_stats)
            if counts is not None:
                counts[tree] += [
                    np.bincount(codes, bootstrap_counts, n_codes)
                    for codes in codes_by_group
                ]
    sums = block.coding.by_input(sums)
    histograms = (
        sums.imag,
        sums.real,
        None if counts is None else block.coding.by_input(counts),
    )
    return np.stack([histograms[statistic] for statistic in statistics], axis=1)


def _find_best_splits(
    histograms: np.ndarray, min_instances: int
) -> tuple[_TreeLevel, np.ndarray]:
    """Return each node's best split by weighted variance reduction, and its children's sums."""
    left = histograms.cumsum(axis=-1)
    right = left[..., -1:] - left
    is_valid = (left[:, _WEIGHT] > 0) & (right[:, _WEIGHT] > 0)
    if min_instances > 1:
        is_valid &= np.minimum(left[:, _COUNT], right[:, _COUNT]) >= min_instances
    left_mean, right_mean = (
        side[:, _SUM] / np.maximum(side[:, _WEIGHT], 1) for side in (left, right)
    )
    gains = (
        is_valid * left[:, _WEIGHT] * right[:, _WEIGHT] * (left_mean - right_mean) ** 2
    )
    gains, n_bins = gains.reshape(len(gains), -1), histograms.shape[-1]
    split_features, edges = np.divmod(gains.argmax(axis=1), n_bins)
    edges[gains.max(axis=1) == 0] = n_bins - 1
    sums = np.stack(
        [
            side[np.arange(len(gains)), :, split_features, edges]
            for side in (left, right)
        ],
        1,
    )
    # Aggregation cost scales with row count; use weights as a proxy only if counts are not tracked.
    child_sizes = sums[..., _COUNT if min_instances > 1 else _WEIGHT]
    right_is_lighter = child_sizes[:, 1] < child_sizes[:, 0]
    return _TreeLevel(split_features, edges, right_is_lighter), sums.reshape(
        2 * len(gains), -1
    )


def _get_node_indices(
    levels: list[_TreeLevel], get_bins: Callable[[int], np.ndarray]
) -> np.ndarray:
    """Return the left-to-right index of the node that each row reaches below the last level."""
    nodes, decisions = np.uint8(0), []
    for level in levels:
        splits = zip(level.inputs.tolist(), level.edges.tolist())
        goes_right = [get_bins(feature_idx) > edge for feature_idx, edge in splits]
        # Each earlier decision selects one of two siblings, until only the row's node remains.
        for decision in reversed(decisions):
            goes_right = [
                left ^ (decision & (left ^ right))
                for left, right in zip(goes_right[::2], goes_right[1::2])
            ]
        decisions += goes_right
        nodes = nodes + nodes + decisions[-1].view(np.uint8)
    return nodes


def _compute_residuals(block: _RowBlock, trees: list[_Tree]) -> np.ndarray:
    residuals = block.labels.copy()
    get_bins = cache(partial(block.coding.bins, block.codes))
    for tree in trees:
        residuals -= tree.values.take(_get_node_indices(tree.levels, get_bins))
    return residuals


def _with_residuals(block: _RowBlock, trees: list[_Tree]) -> _RowBlock:
    return block._replace(labels=_compute_residuals(block, trees))


def _take_rows(
    array: np.ndarray | None, rows: np.ndarray | slice | None
) -> np.ndarray | None:
    if array is None or rows is None:
        return array
    return array[..., rows] if isinstance(rows, slice) else array.take(rows, axis=-1)
