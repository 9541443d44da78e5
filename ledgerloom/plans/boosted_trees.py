"""Second-order gradient boosting with every tree open to review.

Log loss is boosted from probability 0.5. A row's gradient is its probability minus its
label, its Hessian is probability times (1 - probability). Features are cut into bins
once. For each level of a tree, every task adds up the gradients and Hessians of its rows
by node, feature and bin, and Spark adds up the tasks' sums. Only those reach the
driver: their number is bounded by the settings, however many rows there are.

A tree is one row per node, see :data:`NODES`. Node k's children are 2k + 1, for values below
the threshold, and 2k + 2.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.classifier import FEATURES
from ledgerloom.session import work_folder
from ledgerloom.sinks.stored import StoredTable
from ledgerloom.sources.tables import read_table

NODES = ("tree int, node int, feature string, threshold double, missing_first boolean, "
         "gain double, G double, H double, value double")
# Gradients are added up as whole multiples of this, so a sum doesn't depend on how rows are spread over tasks.
UNIT = 2.0 ** -30
MIN_GAIN = 1e-6


@dataclass(frozen=True)
class TreeSettings:
    """``gamma`` is the least gain of a split above two leaves, ``min_child_weight`` the least Hessian
    sum of a child. Scores of finished trees are stored with the rows every ``store_every`` rounds."""
    rounds: int = 100
    depth: int = 5
    step: float = 0.2
    subsample: float = 0.8
    gamma: float = 4.0
    min_child_weight: float = 6.0
    l2: float = 1.0
    bins: int = 256
    seed: int = 42
    store_every: int = 10


@dataclass
class Tree:
    """Node values by node number; ``feature`` is -1 where a node doesn't split."""
    depth: int
    feature: np.ndarray = field(init=False)
    threshold: np.ndarray = field(init=False)
    missing_first: np.ndarray = field(init=False)
    gain: np.ndarray = field(init=False)
    g: np.ndarray = field(init=False)
    h: np.ndarray = field(init=False)
    value: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        size = 2 ** (self.depth + 1) - 1
        self.feature = np.full(size, -1)
        self.missing_first = np.zeros(size, bool)
        self.threshold, self.gain, self.g, self.h, self.value = np.zeros((5, size))

    def node_of(self, values: np.ndarray) -> np.ndarray:
        """The node each row ends in. ``values`` has a column per feature, NaN where missing."""
        at, rows = np.zeros(len(values), np.int64), np.arange(len(values))
        for _ in range(self.depth):
            feature = self.feature[at]
            x = values[rows, feature]
            first = np.where(np.isnan(x), self.missing_first[at], x < self.threshold[at])
            at = np.where(feature < 0, at, 2 * at + 2 - first)
        return at


def score(trees: Sequence[Tree], values: np.ndarray) -> np.ndarray:
    """The summed leaf values of each row."""
    return sum((tree.value[tree.node_of(values)] for tree in trees), np.zeros(len(values)))


def probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-scores))


# ---------------------------------------------------------------- rows in bins

def _present(name: str) -> Column:
    return F.when(~F.isnan(name), F.col(name).cast("double"))


def bin_edges(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Up to ``bins`` thresholds per feature, about equally many rows apart; the first is the least value."""
    shares = [i / (bins - 1) for i in range(bins)]
    edges = rows.agg(*[F.percentile_approx(_present(name), shares, 100 * bins).alias(name) for name in FEATURES]).first()
    return [np.unique(edges[name] or []) for name in FEATURES]


def in_bins(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """``uid``, ``label``, ``score`` 0 and, per feature, the number of thresholds up to its value (NULL: missing)."""
    def place(values: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({name: pd.Series(np.searchsorted(cuts, values[name], "right")).where(
            values[name].notna().to_numpy()).astype("Int16") for name, cuts in zip(FEATURES, edges, strict=True)})

    binned = F.pandas_udf(place, ", ".join(f"{name} smallint" for name in FEATURES))
    return rows.select(
        F.monotonically_increasing_id().alias("uid"), F.col("label").cast("double").alias("label"),
        F.lit(0.0).alias("score"), binned(F.struct(*[_present(name).alias(name) for name in FEATURES])).alias("bins")) \
        .select("uid", "label", "score", "bins.*")


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(name).to_numpy(zero_copy_only=False).astype(float) for name in FEATURES])


def _sampled(uid: np.ndarray, tree: int, settings: TreeSettings) -> np.ndarray:
    """A fixed share of the rows, drawn anew for each tree by mixing the bits of row and tree number."""
    x = uid.astype(np.uint64) + np.uint64((settings.seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)) * 2.0 ** -53 < settings.subsample


# ---------------------------------------------------------------- growing a tree

def level_sums(rows: DataFrame, done: list[Tree], tree: Tree, number: int, level: int,
               settings: TreeSettings) -> np.ndarray:
    """Sums of (gradient, Hessian) by node of the level, feature and bin; missing values are the last bin."""
    start, width = 2 ** level - 1, settings.bins + 2
    shape = (2 ** level, len(FEATURES), width)
    size = int(np.prod(shape))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size), np.int64)
        for batch in batches:
            values = _values(batch)
            at = tree.node_of(values)
            used = (at >= start) & _sampled(batch.column("uid").to_numpy(), number, settings)
            values, at = values[used], at[used]
            p = probability(batch.column("score").to_numpy()[used] + score(done, values))
            bins = np.where(np.isnan(values), width - 1, values).astype(np.int64)
            cell = (((at - start)[:, None] * len(FEATURES) + np.arange(len(FEATURES))) * width + bins).ravel()
            for i, part in enumerate((p - batch.column("label").to_numpy()[used], p * (1 - p))):
                weights = np.repeat(np.rint(part / UNIT), len(FEATURES))
                total[i] += np.bincount(cell, weights, size).astype(np.int64)
        cells = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(cells), *map(pa.array, total[:, cells])], ["cell", "g", "h"])

    found = rows.mapInArrow(add_up, "cell bigint, g bigint, h bigint").groupBy("cell").agg(
        F.sum("g").alias("g"), F.sum("h").alias("h")).toArrow()
    sums = np.zeros((2, size), np.int64)
    sums[:, found["cell"].to_numpy()] = found["g"].to_numpy(), found["h"].to_numpy()
    return sums.reshape(2, *shape)


def grow_level(tree: Tree, level: int, sums: np.ndarray, settings: TreeSettings) -> bool:
    """Give each node of the level its best split, if one gains anything; whether any node was split.

    Equal gains go to the earlier feature, then the lower threshold, then missing values second.
    """
    def part(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g * g / (h + settings.l2)

    grown = False
    for i in range(2 ** level):
        node = 2 ** level - 1 + i
        whole = sums[:, i, 0].sum(axis=-1)
        if not whole[1]:
            continue
        tree.g[node], tree.h[node] = whole * UNIT
        below = sums[:, i, :, :-1].cumsum(axis=-1)[:, :, :-1]
        first = np.stack([below, below + sums[:, i, :, -1:]], axis=-1)
        (g1, h1), (g2, h2) = first * UNIT, (whole[:, None, None, None] - first) * UNIT
        gain = part(g1, h1) + part(g2, h2) - part(tree.g[node], tree.h[node])
        gain[(h1 < settings.min_child_weight) | (h2 < settings.min_child_weight)] = -np.inf
        feature, cut, missing = best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] <= MIN_GAIN:
            continue
        tree.feature[node], tree.threshold[node], tree.missing_first[node] = feature, cut + 1, bool(missing)
        tree.gain[node] = gain[best]
        tree.g[[2 * node + 1, 2 * node + 2]] = g1[best], g2[best]
        tree.h[[2 * node + 1, 2 * node + 2]] = h1[best], h2[best]
        grown = True
    return grown


def finish(tree: Tree, settings: TreeSettings) -> None:
    """Take back splits above two leaves that gain less than ``gamma``, lowest first, and set the leaf values."""
    for node in range(2 ** tree.depth - 2, -1, -1):
        children = [2 * node + 1, 2 * node + 2]
        if tree.feature[node] >= 0 and (tree.feature[children] < 0).all() and tree.gain[node] < settings.gamma:
            tree.feature[node] = -1
            tree.h[children] = 0
    tree.value = np.where(tree.feature < 0, -settings.step * tree.g / (tree.h + settings.l2), 0)


def grow_trees(rows: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Train on the ``train`` split; returns the trees' nodes. Fails if the split is empty.

    NULL and NaN feature values are missing. Rows without a label can't be learned from and are left out.
    """
    train = rows.where("split = 'train' and label is not null and not isnan(label)")
    if train.isEmpty():
        raise ValueError("the train split is empty")
    edges = bin_edges(train, settings.bins)
    stored = StoredTable(in_bins(train, edges), "boosting-rows")
    binned = stored.read()
    trees: list[Tree] = []
    done: list[Tree] = []
    for number in range(settings.rounds):
        tree = Tree(settings.depth)
        for level in range(settings.depth):
            sums = level_sums(binned, done, tree, number, level, settings)
            if not grow_level(tree, level, sums, settings):
                break
        finish(tree, settings)
        trees.append(tree)
        done.append(tree)
        if len(done) == settings.store_every and number + 1 < settings.rounds:
            earlier, stored = stored, StoredTable(with_scores(binned, done), "boosting-rows")
            earlier.drop()
            binned = stored.read()
            done = []
    stored.drop()
    return as_nodes(rows.sparkSession, trees, edges)


def with_scores(rows: DataFrame, trees: list[Tree]) -> DataFrame:
    """The binned rows, the trees' values added to their scores."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = batch.column("score").to_numpy() + score(trees, _values(batch))
            yield batch.set_column(batch.schema.get_field_index("score"), "score", pa.array(scores))

    return rows.mapInArrow(add, rows.schema)


# ---------------------------------------------------------------- trees as a table

def as_nodes(spark: SparkSession, trees: list[Tree], edges: list[np.ndarray]) -> DataFrame:
    rows = []
    for number, tree in enumerate(trees):
        for node in np.flatnonzero((tree.h > 0) | (np.arange(len(tree.h)) == 0)).tolist():
            feature, sums = tree.feature[node], (float(tree.g[node]), float(tree.h[node]))
            if feature < 0:
                rows.append((number, node, None, None, None, None, *sums, float(tree.value[node])))
            else:
                threshold = float(edges[feature][int(tree.threshold[node]) - 1])
                rows.append((number, node, FEATURES[feature], threshold, bool(tree.missing_first[node]),
                             float(tree.gain[node]), *sums, None))
    return spark.createDataFrame(rows, NODES)


def from_nodes(nodes: DataFrame) -> list[Tree]:
    """The trees of a node table, which the settings bound in size."""
    rows = nodes.collect()
    depth = max(int(row.node + 1).bit_length() for row in rows) - 1
    trees = [Tree(depth) for _ in range(max(row.tree for row in rows) + 1)]
    for row in rows:
        tree = trees[row.tree]
        if row.feature is None:
            tree.value[row.node] = row.value
        else:
            tree.feature[row.node] = FEATURES.index(row.feature)
            tree.threshold[row.node], tree.missing_first[row.node] = row.threshold, row.missing_first
    return trees


def tree_probability(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probability``: the trees' probability of label 1."""
    trees = from_nodes(nodes)

    @F.pandas_udf("double")
    def predict(values: pd.DataFrame) -> pd.Series:
        return pd.Series(probability(score(trees, values.to_numpy(float))))

    return rows.withColumn("probability", predict(F.struct(*[_present(name).alias(name) for name in FEATURES])))


def trees_query(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all training rows, store the trees as a table and return it."""
    model = work_folder(spark, "classifier-trees")
    grow_trees(read_table(spark, folder, "training_rows")).write.parquet(model)
    return spark.read.parquet(model)
