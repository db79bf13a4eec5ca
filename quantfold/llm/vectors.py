"""All pairs of similar embedding vectors, by joining cover trees.

On unit vectors a cosine threshold is a distance threshold.  A cover tree
holds nested levels of nodes whose covering radii halve from level to level.
Two trees are walked together, level by level: a pair of nodes is dropped as
soon as its centres lie further apart than both covering radii and the
threshold allow, so every pair of vectors within the threshold is found.

The top level is shared by all machines: centres picked from a bounded sample
give every vector a cell.  Cells are cut into blocks of about ``BLOCK``
vectors, and each block gets its tree once; each pair of blocks whose cells
can hold a similar pair is one task, which walks the two blocks' trees.  Equal
vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.graph import components
from quantfold.llm.storage import stored
from quantfold.llm.text import slices

BLOCK = 4096
MAX_CELLS = 1024
SAMPLE_PER_CELL = 16
RADII = (1.0, 0.5, 0.25, 0.125)
#: Vectors of one tree that are compared with another tree at a time.
NEIGHBOURS = 128
#: Added to distance bounds and taken off products, as pruning computes in single precision.
_SLACK, _ROUNDING = 1e-3, 1e-5


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision; large components don't overflow."""
    points = np.array(rows, np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def rows_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def similar_vectors(vectors: DataFrame, at_least: float = 0.95) -> DataFrame:
    """Direct links and groups of vectors whose cosine is at least ``at_least`` (above 0).

    Takes ``vec_id`` (unique, not null) and ``embedding`` (array of numbers);
    other columns are ignored.  Returns ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept``.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of unequal length.
    A row without an id is not compared; repeated rows count as copies.
    """
    vectors = vectors.select("vec_id", "embedding")
    usable = vectors.where("vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
                           " and exists(embedding, x -> x <> 0)")
    classes = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"))
                     .withColumn("width", F.size("embedding")), "vectors")
    found = stored(_links(classes, at_least), "vector-links")
    groups = components(found.select(F.col("first_id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("first_id").agg(F.sum("links").alias("others"))
    summary = (classes.join(links, "first_id", "left").join(groups, F.col("first_id") == F.col("node"), "left")
               .select("embedding", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("linked"),
                       F.coalesce("component", "first_id").alias("found")))
    return (vectors.join(summary, "embedding", "left")
            .select("vec_id", F.coalesce("linked", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("found", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _centres(classes: DataFrame) -> np.ndarray:
    """Centres far apart, picked one by one from a sample of at most 16,384 vectors of the commonest length.

    They decide only how well cells can be told apart, never which pairs are found.
    """
    common = classes.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return np.empty((0, 0))
    n_cells = min(MAX_CELLS, -(-common["count"] // BLOCK))
    rows = (classes.where(F.col("width") == common["width"]).orderBy(F.xxhash64("first_id"))
            .limit(n_cells * SAMPLE_PER_CELL).select("embedding").collect())
    points = unit(np.array([row[0] for row in rows]))
    chosen, nearest = [0], distances(points, points[:1])[:, 0]
    while len(chosen) < min(n_cells, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def _in_cells(classes: DataFrame, centres: np.ndarray) -> DataFrame:
    """Every vector with its nearest centre and the distance to it; other lengths have cell 0 to themselves."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            width = batch.column("width").to_numpy()
            cell, far = np.zeros(len(width), np.int32), np.full(len(width), 2.0)
            same = np.flatnonzero(width == centres.shape[1])
            if len(same):
                apart = distances(unit(rows_of(batch.column("embedding").take(pa.array(same)))), centres)
                cell[same], far[same] = apart.argmin(axis=1), apart.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far)],
                                             [*batch.schema.names, "cell", "far"])

    kind = classes.schema["embedding"].dataType.simpleString()
    return (classes.select("first_id", "n", "width", "embedding")
            .mapInArrow(run, f"first_id long, n long, width int, embedding {kind}, cell int, far double"))


def _links(classes: DataFrame, at_least: float) -> DataFrame:
    """(first_id, links, low) from each pair of blocks: links found there, and the smallest id they reach."""
    spark = classes.sparkSession
    centres = _centres(classes)
    cells = stored(_in_cells(classes, centres), "vector-cells")
    reach = float(np.sqrt(2 - 2 * at_least)) + _SLACK
    apart = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(distances(centres, centres))]
                                  or [(0, [0.0])], "cell int, apart array<double>")
    sizes = (cells.groupBy("width", "cell").agg(F.max("far").alias("radius"),
                                                F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
             .join(apart, "cell"))
    near = (sizes.alias("x").join(sizes.alias("y"), "width")
            .where(f"get(x.apart, y.cell) <= x.radius + y.radius + {reach}")
            .groupBy("width", F.col("x.cell"), F.col("x.blocks"))
            .agg(F.collect_list(F.struct("y.cell", "y.blocks")).alias("near")))

    def grow(table: pa.Table) -> pa.Table:
        ids = table["first_id"].to_numpy()
        path = ids[cover_path(unit(rows_of(table["embedding"])))]
        return table.append_column("path", pa.array(list(path), pa.list_(pa.int64())))

    placed = cells.join(sizes.select("width", "cell", "blocks"), ["width", "cell"]).select(
        *cells.columns, F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int").alias("block"))
    kind = placed.schema["embedding"].dataType.simpleString()
    trees = placed.groupBy("width", "cell", "block").applyInArrow(
        grow, f"first_id long, n long, width int, embedding {kind}, cell int, far double, block int, path array<long>")
    tasks = (trees.join(near, ["width", "cell"])
             .withColumn("mine", F.struct("cell", "block"))
             .withColumn("other", F.explode(F.expr(
                 "flatten(transform(near, c -> transform(sequence(0, c.blocks - 1),"
                 " b -> named_struct('cell', c.cell, 'block', b))))")))
             .select("width", F.least("mine", "other").alias("low_block"), F.greatest("mine", "other").alias("high_block"),
                     (F.col("mine") <= F.col("other")).alias("is_low"), "first_id", "n", "embedding", "path"))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("first_id")
        ids, n, points = table["first_id"].to_numpy(), table["n"].to_numpy(), unit(rows_of(table["embedding"]))
        path, is_low = rows_of(table["path"]), table["is_low"].to_numpy()
        a = np.flatnonzero(is_low)
        b = a if key[1] == key[2] else np.flatnonzero(~is_low)
        left, right = (CoverTree(points[side], np.searchsorted(ids[side], path[side])) for side in (a, b))
        linked = linked_pairs(left, right, at_least)
        if b is a:
            np.fill_diagonal(linked, False)
        of_a, of_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        for i, j in _positions(linked):
            np.add.at(of_a, i, n[b[j]])
            np.add.at(of_b, j, n[a[i]])
        links, low, before = np.zeros(len(ids), np.int64), ids.copy(), None
        links[a], links[b] = of_a, of_b
        while before is None or (before != low).any():
            before = low.copy()
            for i, j in _positions(linked):
                np.minimum.at(low, a[i], low[b[j]])
                np.minimum.at(low, b[j], low[a[i]])
        some = links > 0
        return pa.table({"first_id": ids[some], "links": links[some], "low": low[some]})

    return (tasks.groupBy("width", "low_block", "high_block")
            .applyInArrow(run, "first_id long, links long, low long"))


def _positions(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and column numbers of the links, a few rows at a time, as nearly all vectors of two blocks may be linked."""
    for start in range(0, len(linked), 32):
        i, j = np.divmod(np.flatnonzero(linked[start:start + 32]), linked.shape[1])
        yield i + start, j


def _net(points: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray]:
    """Split members into nodes within ``radius`` of their first member, those centres being further apart."""
    nodes, left = [], members
    while len(left):
        head = left[:64]
        close, chosen = distances(points[head], points[head]) <= radius, [0]
        for i in range(1, len(head)):
            if not close[i, chosen].any():
                chosen.append(i)
        apart = distances(points[head[chosen]], points[left])
        apart[np.arange(len(chosen)), chosen] = -1.0
        nearest, covered = apart.argmin(axis=0), apart.min(axis=0) <= radius
        order = np.lexsort((apart.min(axis=0)[covered], nearest[covered]))
        ends = np.cumsum(np.bincount(nearest[covered], minlength=len(chosen)))[:-1]
        nodes += np.split(left[covered][order], ends)
        left = left[~covered]
    return nodes


def cover_path(points: np.ndarray) -> np.ndarray:
    """For each point the centres of its nodes, a column per level of ``RADII``."""
    path = np.empty((len(points), len(RADII)), np.int64)
    nodes = [np.arange(len(points))]
    for level, radius in enumerate(RADII):
        nodes = [part for node in nodes for part in (_net(points, node, radius) if len(node) > 1 else [node])]
        for node in nodes:
            path[node, level] = node[0]
    return path


class CoverTree:
    """Nested levels of nodes, each with its centre, its true covering radius and the node above it.

    Points are reordered so that those of a node lie side by side.
    """

    def __init__(self, points: np.ndarray, path: np.ndarray):
        self.order = np.lexsort(path.T[::-1])
        self.points, self.light, path = points[self.order], points.astype(np.float32), path[self.order]
        self.centres, self.radii, self.above = [], [], []
        self.node = []  # of each point, level by level
        starts_node, above = np.arange(len(points)) == 0, np.zeros(len(points), np.int64)
        for column in path.T:
            starts_node[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(starts_node)
            cosines = np.einsum("ij,ij->i", self.points, points[column])
            lowest = np.minimum.reduceat(cosines, starts) if len(starts) else cosines
            self.centres.append(column[starts])
            self.radii.append(np.sqrt(np.maximum(0.0, 2.0 - 2.0 * lowest)).astype(np.float32))
            self.above.append(above[starts])
            above = np.cumsum(starts_node) - 1
            self.node.append(above)


def linked_pairs(left: CoverTree, right: CoverTree, at_least: float) -> np.ndarray:
    """Which points of two trees have a cosine of at least ``at_least``, by dual traversal.

    Neighbours in the left tree go down the right one together: a node there is
    followed as long as it is near any of their own nodes on that level.
    """
    linked = np.zeros((len(left.points), len(right.points)), bool)
    if not linked.size:
        return linked
    reach = np.float32(np.sqrt(2 - 2 * at_least) + _SLACK)

    # |x - y| <= r + s for unit vectors where x.y + r * s + r**2 / 2 + s**2 / 2 >= 1: one product of longer vectors
    def mine(level: int, nodes: slice) -> np.ndarray:
        r = left.radii[level][nodes]
        return np.column_stack([left.light[left.centres[level][nodes]], r, r * r / 2, np.ones_like(r)])

    def theirs(level: int, nodes: np.ndarray) -> np.ndarray:
        s = right.radii[level][nodes] + reach
        return np.column_stack([right.light[right.centres[level][nodes]], s, np.ones_like(s), s * s / 2])

    top = np.arange(len(right.centres[0]))
    top_level = theirs(0, top)
    for start in range(0, len(left.points), NEIGHBOURS):
        rows, nodes, others = slice(start, start + NEIGHBOURS), top, top_level
        for level, node in enumerate(left.node):
            if level:
                nodes = np.flatnonzero(np.isin(right.above[level], nodes))
                others = theirs(level, nodes)
            near = mine(level, slice(node[rows][0], node[rows][-1] + 1)) @ others.T >= 1 - _ROUNDING
            nodes = nodes[near.any(axis=0)]
        columns = np.flatnonzero(np.isin(right.node[-1], nodes))
        linked[np.ix_(left.order[rows], right.order[columns])] = left.points[rows] @ right.points[columns].T >= at_least
    return linked
