"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

A vector's score for an anchor is the inner product of the two, in whole numbers. An
anchor's positives are its nearest vectors of the same label; the hard negatives
of a positive are the best vectors of other labels whose score lies in a window
below the positive's.

The tree is fitted on a bounded sample. Each inner node has several split points, and a
vector belongs to the nearest one's subtree. For every pair of siblings the tree
keeps the range of distances from one's split point to all vectors under the other. A
window of scores is an annulus around the anchor, and a subtree is skipped
when its range can't meet the annulus. Leaves are searched exactly, so the sample
affects speed only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.workers import ship_by_value
from strata.sinks.publish import written

#: Vectors that the tree is fitted on, split points of a node, and sample vectors that a leaf holds at most.
SAMPLE, FAN_OUT, LEAF = 4096, 8, 64
#: Rows and anchors that meet in one block.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 1024
#: Anchors compared with a block at once.
_STEP = 128
_VECTORS = "vec_id bigint, label bigint, vector array<bigint>"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part, with components floor(scale * x); shorter vectors end in zeros."""
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(usable & finite).select("vec_id", F.col("label").cast("bigint").alias("label"), whole.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, which hold whole numbers up to 2**53 exactly."""
    out = np.zeros((len(column), width))
    values, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T), 0))


class Tree:
    """Split points of every node, its children (a node's number, or ~leaf), and ranges between siblings."""

    def __init__(self, sample: np.ndarray):
        self.points: list[np.ndarray] = []
        self.children: list[np.ndarray] = []
        self.leaves = 0
        self.root = self._grow(sample)
        self.low = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.high = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    def _grow(self, sample: np.ndarray) -> int:
        spread = [0]
        if len(sample) > LEAF:
            far = _distances(sample, sample[:1])[:, 0]
            while len(spread) < FAN_OUT and far.max() > 0:
                spread.append(int(far.argmax()))
                far = np.minimum(far, _distances(sample, sample[spread[-1:]])[:, 0])
        if len(spread) == 1:
            self.leaves += 1
            return ~(self.leaves - 1)
        node = len(self.points)
        self.points.append(sample[spread])
        self.children.append(np.zeros(0, np.int64))
        nearest = _distances(sample, sample[spread]).argmin(1)
        self.children[node] = np.array([self._grow(sample[nearest == i]) for i in range(len(spread))])
        return node

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector; widens the ranges along its path."""
        leaf = np.zeros(len(x), np.int64)
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                leaf[rows] = ~node
            elif len(rows):
                far = _distances(x[rows], self.points[node])
                nearest = far.argmin(1)
                for j, child in enumerate(self.children[node].tolist()):
                    own = far[nearest == j]
                    if len(own):
                        self.low[node][:, j] = np.minimum(self.low[node][:, j], own.min(0))
                        self.high[node][:, j] = np.maximum(self.high[node][:, j], own.max(0))
                        todo.append((child, rows[nearest == j]))
        return leaf

    def meeting(self, x: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold vectors at a distance from inner to outer, each with the rows of x it concerns."""
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                yield ~node, rows
            elif len(rows):
                far = _distances(x[rows], self.points[node])
                least = np.maximum(far - outer[rows, None], inner[rows, None] - far)
                for j, child in enumerate(self.children[node].tolist()):
                    meets = (least <= self.high[node][:, j]) & (far + outer[rows, None] >= self.low[node][:, j])
                    todo.append((child, rows[meets.all(1)]))


def _best(anchor: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> np.ndarray:
    """Indexes of each anchor's first candidates: higher scores first, then smaller ids."""
    order = np.lexsort((vec_id, -score, anchor))
    starts = np.flatnonzero(np.diff(anchor[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < most]


def _placed(tree: Tree, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.place(_matrix(batch.column(2), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int64())], [*batch.schema.names, "leaf"])

    return run


def _ranges(tree: Tree, width: int):
    """Distance ranges between siblings, and squared lengths, over the rows of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = [np.inf, -np.inf]
        for batch in batches:
            x = _matrix(batch.column(2), width)
            tree.place(x)
            if len(x):
                square = (x * x).sum(1)
                lengths = [min(lengths[0], square.min()), max(lengths[1], square.max())]
        rows = [(-1, 0, 0, *lengths)]
        for node, (low, high) in enumerate(zip(tree.low, tree.high)):
            rows += [(node, i, j, low[i, j], high[i, j]) for i, j in zip(*np.nonzero(high >= low))]
        yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)], ["node", "i", "j", "low", "high"])

    return run


def _visits(tree: Tree, width: int, lengths: tuple[float, float]):
    """A row for each leaf that may hold vectors in an anchor's window of scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            low, high = (batch.column(c).to_numpy().astype(float) for c in ("low", "high"))
            square = (x * x).sum(1)
            slack = 1e-6 * (1 + np.sqrt(square) + np.sqrt(max(lengths[1], 0)))  # rounding of square roots
            inner = np.sqrt(np.maximum(square + lengths[0] - 2 * high, 0)) - slack
            outer = np.sqrt(np.maximum(square + lengths[1] - 2 * low, 0)) + slack
            for leaf, rows in tree.meeting(x, inner, outer):
                if len(rows):
                    part = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array([leaf] * len(rows), pa.int64())], [*part.schema.names, "leaf"])

    return run


def _searched(width: int, most: int, window: tuple[int, int] | None):
    """Best candidates of each anchor in one block: of its own label, or of others within each positive's window."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if len(rows) and len(anchors):
            (x, y) = (_matrix(t["vector"].combine_chunks(), width) for t in (rows, anchors))
            (ids, labels), (own_id, own_label) = ((t["vec_id"].to_numpy(), t["label"].to_numpy()) for t in (rows, anchors))
            low, high = anchors["low"].to_numpy(), anchors["high"].to_numpy()
            positives = anchors["positives"].to_pylist() if window else [[None]] * len(anchors)
            for at in range(0, len(anchors), _STEP):
                part = slice(at, at + _STEP)
                score = (y[part] @ x.T).astype(np.int64)
                same = labels == own_label[part, None]
                anchor, row = np.nonzero((same != bool(window)) & (score >= low[part, None]) & (score <= high[part, None]))
                score, anchor = score[anchor, row], anchor + at
                for k in range(max(map(len, positives[part]))):
                    if window:
                        limit = np.array([p[k] if k < len(p) else -1 for p in positives])[anchor]
                        fits = (limit >= 0) & (score * window[1] >= limit * window[0]) & (score <= limit)
                    else:
                        fits = ids[row] != own_id[anchor]
                    a, r, s = anchor[fits], row[fits], score[fits]
                    best = _best(a, s, ids[r], most)
                    found.append(np.stack([own_id[a[best]], np.full(len(best), k), ids[r[best]], s[best]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive", "vec_id", "score"])

    return run


class Index:
    """All vectors in the leaves of a tree."""

    def __init__(self, vectors: DataFrame):
        self.rows = written(vectors, "hard-negatives")
        self.width = self.rows.agg(F.max(F.size("vector"))).first()[0] or 1
        picked = self.rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
        self.sample = {"vec_id": picked["vec_id"].to_numpy(), "label": picked["label"].to_numpy()}
        self.sample["x"] = _matrix(picked["vector"].combine_chunks(), self.width)
        self.tree = Tree(self.sample["x"] if len(picked) else np.zeros((1, self.width)))
        ranges = self.rows.mapInArrow(_ranges(self.tree, self.width), "node bigint, i bigint, j bigint, low double, high double")
        self.lengths = (0.0, 0.0)
        placed = written(self.rows.mapInArrow(_placed(self.tree, self.width), f"{_VECTORS}, leaf bigint"), "hard-negatives")
        for node, i, j, low, high in ranges.groupBy("node", "i", "j").agg(F.min("low"), F.max("high")).collect():
            if node < 0:
                self.lengths = (low, high)
            else:
                self.tree.low[node][i, j], self.tree.high[node][i, j] = low, high
        sizes = dict(placed.groupBy("leaf").count().collect())
        parts = [-(-sizes.get(leaf, 0) // BLOCK_ROWS) for leaf in range(self.tree.leaves)]
        self.parts = F.element_at(F.array(*map(F.lit, parts)), (F.col("leaf") + 1).cast("int"))
        self.placed = placed.withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), self.parts).cast("int"))

    def search(self, anchors: DataFrame, n_anchors: int, most: int, window: tuple[int, int] | None = None) -> DataFrame:
        """The first ``most`` vectors for each anchor (and positive) with a score from ``low`` to ``high``.

        Leaves are cut into blocks of rows and the anchors that visit them into blocks of anchors, so
        no group grows with the data. Each block returns its best, and the best of those remain.
        """
        schema = ", ".join(f"{name} {kind}" for name, kind in anchors.dtypes)
        visits = anchors.mapInArrow(_visits(self.tree, self.width, self.lengths), f"{schema}, leaf bigint")
        turns = max(1, -(-n_anchors // BLOCK_ANCHORS))
        visits = visits.withColumn("part", F.explode(F.when(self.parts > 0, F.sequence(F.lit(0), self.parts - 1))))
        visits = visits.withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int"))
        rows = self.placed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
        block = ["leaf", "part", "turn"]
        found = rows.groupBy(*block).cogroup(visits.groupBy(*block)).applyInArrow(
            _searched(self.width, most, window), "anchor_id bigint, positive bigint, vec_id bigint, score bigint"
        )
        order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    def least_scores(self, most: int):
        """Adds ``low``: the score of the last positive that the sample alone would give."""
        sample = self.sample

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                score = _matrix(batch.column(2), self_width) @ sample["x"].T
                other = (batch.column(1).to_numpy()[:, None] != sample["label"]) | (batch.column(0).to_numpy()[:, None] == sample["vec_id"])
                score[other] = -(2.0**62)
                low = np.sort(score, axis=1)[:, -most].astype(np.int64) if score.shape[1] >= most else np.full(len(score), -(2**62))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low)], [*batch.schema.names, "low"])

        self_width = self.width
        return run


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score), rank from 1.

    ``vectors`` has vec_id, embedding and label. Rows with a NULL label or embedding, or a component that is NULL
    or not finite, take no part. Components become floor(scale * x). A negative's score is at least
    window[0] / window[1] of its positive's and at most equal to it; equal scores go by smaller vec_id.
    Rows that share a vec_id are candidates of their own but never each other's positives; as an
    anchor, the least of them by label and vector counts. Scores must stay below 2**53.
    """
    index = Index(whole_vectors(vectors, scale))
    own = index.rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least")).select("vec_id", "least.*")
    n_anchors = own.count()
    first = own.mapInArrow(index.least_scores(positives), f"{_VECTORS}, low bigint").withColumn("high", F.lit(1 << 62))
    near = written(index.search(first, n_anchors, positives), "hard-negatives")
    each = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    asked = own.join(each, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", F.col("near.score").alias("positives"))
    least = F.array_min(F.filter("positives", lambda s: s >= 0))
    asked = asked.withColumn("low", F.floor(least * window[0] / window[1])).withColumn("high", F.array_max("positives"))
    found = index.search(written(asked.where("low is not null"), "hard-negatives"), n_anchors, negatives, window)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor_id", "positive"])
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


ship_by_value(__name__)
