"""Gradient-boosted trees for sparse features, such as one-hot encoded categories.

Spark's own trees read every column of every row, so a flight costs as much as there are flight
numbers and airports. Here a row costs as much as it has values other than zero. Losses, splits,
leaves and settings are those of Spark's ``GBTClassifier``.

A feature is cut at up to ``maxBins - 1`` thresholds. Each threshold has a slot. A row holds, per
feature, the slot of its interval, and none for the interval of zero; a split is then a range of slots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values of a feature are told apart to this share of the rows when its thresholds are chosen.
VALUE_RANKS = 10_000
ROWS_PER_PARTITION = 20_000
MAX_ROWS_PER_PARTITION = 500_000
# A subtree of six levels has 63 splits, one for each bit of a word: seven for its upper three levels, then seven for
# each of the eight subtrees below them. Seven bits at once lead through three levels.
LEVELS_PER_STEP = 3
LEVELS_PER_WORD = 2 * LEVELS_PER_STEP
BITS_PER_STEP = 2**LEVELS_PER_STEP - 1
ANY_STEP = 2**BITS_PER_STEP - 1
# The driver adds up the sums of at most so many tasks itself.
MOST_SUMS = 32
# Every so many trees the scores start afresh from the rows, so that no task has a long history.
TREES_PER_START = 20
# Gradients are whole multiples of this, so their sums are exact in whatever order tasks add them.
GRADIENT_UNIT = 2.0**-24


def _steps() -> np.ndarray:
    """The node below three levels, for every way in which their seven splits can send a row (bit 1: right)."""
    right, node = np.arange(ANY_STEP + 1), np.zeros(ANY_STEP + 1, int)
    for _ in range(LEVELS_PER_STEP):
        node += node + 1 + (right >> node & 1)
    return node - BITS_PER_STEP


STEPS = _steps()


class Slots:
    """Thresholds in the order of features and values, with the slots on the far side of each from zero."""

    def __init__(self, features: np.ndarray, thresholds: np.ndarray):
        self.features, self.thresholds = features, thresholds
        # Complex numbers sort by their real part, then by the imaginary one.
        self.points = features + 1j * thresholds
        self.n = len(features)
        # Blocks of rows pass through every job, so they are kept small.
        self.kind = np.uint16 if self.n < 1 << 16 else np.int32
        at = np.arange(self.n)
        beyond_zero = self.zero(features) <= at
        # The last entry, for threshold -1, is a range without slots: all rows go left.
        self.low = np.append(np.where(beyond_zero, at, np.searchsorted(features, features)), 1).astype(np.int32)
        self.high = np.append(np.where(beyond_zero, np.searchsorted(features, features, "right") - 1, at), 0).astype(np.int32)
        self.right = np.append(beyond_zero, True)

    def zero(self, features: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.points, features + 0j)

    def rows(self, vectors: pa.StructArray) -> np.ndarray:
        """Slots of feature vectors, a column for each; ``n`` where there is none."""
        values = vectors.field("values")
        sizes = values.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        feature = place.copy()
        # Dense vectors have no list of indices: a value's place is its feature.
        feature[np.repeat(vectors.field("type").to_numpy(zero_copy_only=False) == 0, sizes)] = vectors.field("indices").flatten().to_numpy()
        at, zero = self._intervals(feature, values.flatten().to_numpy())
        slots = np.full((sizes.max(initial=0), len(sizes)), self.n, self.kind)
        slots[place, row] = np.where(at == zero, self.n, at - (at > zero))
        return slots

    def _intervals(self, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many thresholds lie before each value, and how many before zero of its feature."""
        features = np.arange(feature.max(initial=-1) + 1)
        first = np.searchsorted(self.features, features)
        n = (np.searchsorted(self.features, features, "right") - first)[feature]
        # Most features have one threshold, which takes no search.
        at = first[feature]
        at += (n == 1) & (np.append(self.thresholds, 0)[at] < value)
        several = n > 1
        at[several] = np.searchsorted(self.points, feature[several] + 1j * value[several])
        return at, self.zero(features)[feature]

    def turns(self, splits: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """A tree made ready for ``descend``; ``splits`` fills its levels, and -1 sends all rows left.

        For every few levels: their number, a word per subtree and slot, whose bits are the splits that have
        the slot in their range, and a word per subtree with the splits that send such rows left.
        """
        found, depth = [], (len(splits) + 1).bit_length() - 1
        for top in range(0, depth, LEVELS_PER_WORD):
            levels = min(LEVELS_PER_WORD, depth - top)
            inside, left = np.zeros((1 << top, self.n + 1), np.uint64), np.zeros(1 << top, np.uint64)
            for level in range(levels):
                for node, split in enumerate(splits[(1 << top + level) - 1 : (2 << top + level) - 1]):
                    tree, place = divmod(node, 1 << level)
                    step, low = divmod(level, LEVELS_PER_STEP)
                    above, place = divmod(place, 1 << low)
                    bit = np.uint64(1 << BITS_PER_STEP * (step + above) + (1 << low) - 1 + place)
                    inside[tree, self.low[split] : self.high[split] + 1] |= bit
                    if not self.right[split]:
                        left[tree] |= bit
            found.append((levels, inside, left))
        return found

    def descend(self, turns: list[tuple[int, np.ndarray, np.ndarray]], rows: np.ndarray) -> np.ndarray:
        """Each row's node, counted from 0, below the levels of ``turns``."""
        tree = np.zeros(rows.shape[1], np.int64)
        for levels, inside, left in turns:
            right = np.zeros(len(tree), np.uint64)
            for slot in rows:
                right |= inside.take(slot if len(inside) == 1 else tree * (self.n + 1) + slot)
            right ^= left[0] if len(left) == 1 else left[tree]
            right = right.view(np.int64)
            node = STEPS.take(right & ANY_STEP)
            if levels > LEVELS_PER_STEP:
                below = right >> BITS_PER_STEP * (node + 1) & ANY_STEP
                node = (node << LEVELS_PER_STEP) + STEPS.take(below)
            # Levels that the subtree lacks have no splits, so they lead left.
            tree = (tree << levels) + (node >> -levels % LEVELS_PER_STEP)
        return tree

    def fewer_go_right(self, sums: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """For each node, 1 if its split sends fewer rows right than left, else 0."""
        far = np.array([node[0, self.low[split] : self.high[split] + 1].sum() for node, split in zip(sums, splits)])
        right = np.where(self.right[splits], far, sums[:, 0, -1] - far)
        return (2 * right < sums[:, 0, -1]).astype(int)

    def best_split(self, sums: np.ndarray) -> tuple[int, float, float]:
        """The threshold that lowers the variance most (-1 if none does), and the mean on its left and right."""
        sums = sums * [[1], [GRADIENT_UNIT]]
        n, total = sums[:, -1]
        before = np.cumsum(np.pad(sums[:, : self.n], ((0, 0), (1, 0))), axis=1)
        n_far, far = before[:, self.high[:-1] + 1] - before[:, self.low[:-1]]
        possible = (n_far > 0) & (n_far < n)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(possible, far**2 / n_far + (total - far) ** 2 / (n - n_far) - total**2 / n, 0)
        best = int(gain.argmax()) if self.n else -1
        if best < 0 or gain[best] <= 1e-9:
            mean = float(total / n) if n else 0.0
            return -1, mean, mean
        means = far[best] / n_far[best], (total - far[best]) / (n - n_far[best])
        left, right = reversed(means) if self.right[best] else means
        return best, float(left), float(right)


def _thresholds(values: list[tuple[float, int]], n: int, most: int) -> list[float]:
    """Cuts between a feature's values (ascending, with their counts) into about equally many rows."""
    middles = [(a + b) / 2 for (a, _), (b, _) in zip(values, values[1:])]
    if len(middles) <= most:
        return middles
    cuts, seen, target = [], 0, n / (most + 1)
    for middle, (_, count), (_, following) in zip(middles, values, values[1:]):
        seen += count
        if abs(seen - target) < abs(seen + following - target):
            cuts.append(middle)
            target += n / (most + 1)
    return cuts


def find_slots(vectors: DataFrame, n: int, max_bins: int) -> Slots:
    """Thresholds of every feature of the ``n`` vectors ``v``, from the counts of its values."""
    cells = vectors.selectExpr("inline(arrays_zip(coalesce(v.indices, sequence(0, size(v.values) - 1)), v.values)) AS (feature, value)")
    counts = cells.where("value != 0").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = F.floor(F.sum("n").over(Window.partitionBy("feature").orderBy("value")) * VALUE_RANKS / F.lit(max(n, VALUE_RANKS)))
    ranked = counts.withColumn("rank", rank).groupBy("feature", "rank").agg(F.max("value"), F.sum("n"))
    found: dict[int, list[tuple[float, int]]] = {}
    for feature, _, value, count in ranked.collect():
        found.setdefault(feature, []).append((value, count))
    points = []
    for feature, values in sorted(found.items()):
        zeros = n - sum(count for _, count in values)
        cuts = _thresholds(sorted(values + [(0.0, zeros)] * (zeros > 0)), n, max_bins - 1)
        points += [(feature, cut) for cut in cuts]
    return Slots(np.array([f for f, _ in points], np.int64), np.array([t for _, t in points], float))


def _gradient(sign: np.ndarray, score: np.ndarray | None) -> np.ndarray:
    """What the next tree learns: the class (-1 or 1) at first, then the falling slope of the logistic loss."""
    exact = sign if score is None else 4 * sign / (1 + np.exp(2 * sign * score))
    return np.round(exact / GRADIENT_UNIT)


class SparseGBTModel(Model, HasFeaturesCol, HasProbabilityCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees. ``splits`` and ``leaves`` list those of all trees, level by level; a split is the number of a threshold."""

    slotFeatures = Param(Params._dummy(), "slotFeatures", "feature of each threshold", TypeConverters.toListInt)
    thresholds = Param(Params._dummy(), "thresholds", "thresholds of all features", TypeConverters.toListFloat)
    splits = Param(Params._dummy(), "splits", "thresholds that the trees split at", TypeConverters.toListInt)
    leaves = Param(Params._dummy(), "leaves", "what each leaf adds to the score", TypeConverters.toListFloat)
    depth = Param(Params._dummy(), "depth", "levels of splits in a tree", TypeConverters.toInt)

    def _arrays(self) -> tuple[Slots, np.ndarray, np.ndarray]:
        get, depth = self.getOrDefault, self.getOrDefault("depth")
        slots = Slots(np.array(get("slotFeatures"), np.int64), np.array(get("thresholds"), float))
        return slots, np.array(get("splits"), int).reshape(-1, 2**depth - 1), np.array(get("leaves")).reshape(-1, 2**depth)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slots, splits, leaves = self._arrays()

        @F.arrow_udf("double")
        def chance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = [slots.turns(tree) for tree in splits]
            for vectors in batches:
                yield pa.array(1 / (1 + np.exp(-2 * _score(slots, trees, leaves, slots.rows(vectors)))))

        scored = dataset.withColumn("_chance", chance(F.unwrap_udt(self.getFeaturesCol())))
        probability = array_to_vector(F.array(1 - F.col("_chance"), F.col("_chance")))
        prediction = (F.col("_chance") > 0.5).cast("double")
        return scored.withColumns({self.getProbabilityCol(): probability, self.getPredictionCol(): prediction}).drop("_chance")


def _score(slots: Slots, trees: list, leaves: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the trees' leaves for each row; ``trees`` holds the ``turns`` of each."""
    score, rows = np.zeros(rows.shape[1]), rows.astype(np.intp)
    for tree, leaf in zip(trees, leaves):
        score += leaf.take(slots.descend(tree, rows))
    return score


class SparseGBTClassifier(GBTClassifier):
    """``GBTClassifier`` whose work grows with the values other than zero, not with the columns.

    Takes the column names, ``maxIter``, ``maxDepth``, ``stepSize`` and ``maxBins``.
    """

    def _fit(self, dataset: DataFrame) -> SparseGBTModel:
        vectors = dataset.select(F.unwrap_udt(self.getFeaturesCol()).alias("v"), F.col(self.getLabelCol()).cast("double").alias("label"))
        n, depth = vectors.count(), self.getMaxDepth()
        slots = find_slots(vectors, n, self.getMaxBins())
        cores = dataset.sparkSession.sparkContext.defaultParallelism
        parts = max(min(cores, n // ROWS_PER_PARTITION + 1), n // MAX_ROWS_PER_PARTITION + 1)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = slots.rows(batch.column("v"))
                sign = (2 * batch.column("label").to_numpy() - 1).astype(np.int8)
                yield pa.record_batch({"rows": [rows.tobytes()], "sign": [sign.tobytes()]})

        def whole(blocks: Iterator) -> Iterator[tuple]:
            """All rows of a task in one block."""
            signs, rows = [], []
            for block in blocks:
                signs.append(np.frombuffer(block.sign, np.int8))
                rows.append(np.frombuffer(block.rows, slots.kind).reshape(-1, len(signs[-1])))
            if rows:
                width = max(map(len, rows))
                yield np.hstack([np.pad(r, ((0, width - len(r)), (0, 0)), constant_values=slots.n) for r in rows]), np.concatenate(signs), None

        blocks = vectors.repartition(parts).mapInArrow(encode, "rows binary, sign binary").rdd.mapPartitions(whole)
        grow = _grow_in_task if parts == 1 else _grow_by_levels
        splits, leaves = grow(blocks, slots, depth, [1.0] + [self.getStepSize()] * (self.getMaxIter() - 1), parts)
        model = SparseGBTModel()
        model._set(
            featuresCol=self.getFeaturesCol(), probabilityCol=self.getProbabilityCol(), predictionCol=self.getPredictionCol(), depth=depth,
            slotFeatures=slots.points.real.astype(int).tolist(), thresholds=slots.points.imag.tolist(),
            splits=np.ravel(splits).tolist(), leaves=np.ravel(leaves).tolist(),
        )
        return model


def _sums(slots: Slots, block: tuple, splits: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rows and sum of gradients for the ``wanted`` nodes below ``splits``, by slot and, in the last place, of all their rows."""
    rows, sign, score = block
    place = np.full(len(splits) + 1, -1)
    place[wanted] = np.arange(len(wanted))
    node = place[slots.descend(slots.turns(splits), rows)]
    if len(wanted) <= len(splits):
        among = np.flatnonzero(node >= 0)
        rows, sign, node, score = rows[:, among], sign[among], node[among], None if score is None else score[among]
    gradient, nodes, width = _gradient(sign, score), len(wanted), slots.n + 2
    found = np.zeros((2, nodes * width))
    for slot in rows:
        at = node * width + slot
        found += np.bincount(at, minlength=nodes * width), np.bincount(at, gradient, nodes * width)
    found = found.reshape(2, nodes, width)
    found[:, :, -1] = np.bincount(node, minlength=nodes), np.bincount(node, gradient, nodes)
    return found.swapaxes(0, 1)


def _grow(slots: Slots, sums: Callable[[np.ndarray, np.ndarray], np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """One tree: its splits, level by level, and the mean gradient of each leaf.

    ``sums`` is asked for one of two sibling nodes, the one with fewer rows. The other's are what is left of their parent's.
    """
    splits, wanted = np.empty(0, int), np.zeros(1, int)
    nodes = sums(splits, wanted)
    for level in range(depth):
        best = [slots.best_split(node) for node in nodes]
        chosen = np.array([split for split, _, _ in best])
        splits = np.append(splits, chosen)
        if level < depth - 1:
            right = slots.fewer_go_right(nodes, chosen)
            parents, at = nodes, np.arange(len(nodes))
            fewer = sums(splits, 2 * at + right)
            nodes = np.empty((2 * len(at), *fewer.shape[1:]))
            nodes[2 * at + right], nodes[2 * at + 1 - right] = fewer, parents - fewer
    return splits, np.array([mean for _, *means in best for mean in means])


def _rescored(slots: Slots, block: tuple, splits: list[np.ndarray], leaves: list[np.ndarray]) -> tuple:
    """The block with the trees' scores added to its own."""
    rows, sign, score = block
    return rows, sign, _score(slots, [slots.turns(tree) for tree in splits], leaves, rows) + (0 if score is None else score)


def _grow_in_task(blocks: RDD, slots: Slots, depth: int, weights: list[float], parts: int) -> tuple[list, list]:
    """All trees for the rows of a single small partition, where starting jobs would take longer than the work."""

    def grow(block: tuple) -> tuple[list, list]:
        splits, leaves = [], []
        for weight in weights:
            split, leaf = _grow(slots, lambda above, wanted: _sums(slots, block, above, wanted), depth)
            splits.append(split)
            leaves.append(leaf * weight)
            block = _rescored(slots, block, splits[-1:], leaves[-1:])
        return splits, leaves

    return blocks.map(grow).first()


def _grow_by_levels(blocks: RDD, slots: Slots, depth: int, weights: list[float], parts: int) -> tuple[list, list]:
    """All trees, with a job for each level: tasks sum up their rows, and the driver splits the nodes by the totals.

    Sums are as large as there are slots and nodes, however many rows there are. Those of many tasks are added up by other tasks first.
    """
    splits, leaves = [], []
    start = last = now = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def sums(above: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        return now.map(lambda block: _sums(slots, block, above, wanted)).treeReduce(add, 1 if parts <= MOST_SUMS else 2)

    try:
        for weight in weights:
            # The first level's job also adds the tree before to the scores.
            split, leaf = _grow(slots, sums, depth)
            splits.append(split)
            leaves.append(leaf * weight)
            if last is not start:
                last.unpersist()
            last, fresh = now, len(splits) % TREES_PER_START == 0
            source, new = (start, slice(None)) if fresh else (last, slice(-1, None))
            now = _add_trees(source, slots, splits[new], leaves[new]).persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        for rdd in (last, now, start):
            rdd.unpersist()
    return splits, leaves


def _add_trees(blocks: RDD, slots: Slots, splits: list[np.ndarray], leaves: list[np.ndarray]) -> RDD:
    return blocks.map(lambda block: _rescored(slots, block, splits, leaves))
