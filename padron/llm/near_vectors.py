"""Near-duplicate vectors by a subspace pigeonhole join.

Vectors are scaled to length one and rotated, so that their differences spread
over all coordinates, and cut into blocks of a few dimensions.  If two vectors
are within a squared distance, at least one block is within its proportional
part of it.  For every block, each vector visits the grid cells that its part
reaches, and the pairs found in any block are verified on the whole vectors.

Equal vectors are compared once and counted as often as they occur.  Cells
with many vectors are dealt out in tiles, which are large, since every vector is
sent once for each tile across from it, and compared in small steps.  A tile returns how many links
each vector has and which linked set it belongs to, never the pairs.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.storage import stored
from padron.llm.vectors import matrix, usable_vectors
from padron.operators.components import connected_components

BLOCK_DIMS = 16
GRID_DIMS = 2  # coordinates of a block that the grid uses
CELL_RADII = 4  # width of a cell in search radii
TILE = 16384  # vectors on either side of a tile
TILE_VALUES = 1 << 20  # and their components
PAIRS = 1 << 18  # pairs that are compared at once
_SLACK = 1e-9


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def parts(dims: int, cosine: float) -> list[tuple[slice, float]]:
    """The blocks of dimensions, each with its proportional part of the squared distance that ``cosine`` allows."""
    cuts = range(0, dims, BLOCK_DIMS)
    return [(slice(i, min(i + BLOCK_DIMS, dims)), 2 * (1 - cosine) * (min(i + BLOCK_DIMS, dims) - i) / dims + _SLACK) for i in cuts]


def _cells(cosine: float, seeking: bool):
    """Rows of ``id, copies, label, vector`` for each block and cell: the home cell, or all cells in reach."""

    def run(batches):
        for batch in batches:
            for rows in ([batch] if len({len(v) for v in batch.column("vector")}) < 2 else (batch.slice(i, 1) for i in range(len(batch)))):
                if not rows.num_rows:
                    continue
                vectors = matrix(pa.chunked_array([rows.column("vector")])).astype(np.float64)
                turned = vectors / np.linalg.norm(vectors, axis=1)[:, None] @ rotation(vectors.shape[1])
                for block, (dims, budget) in enumerate(parts(vectors.shape[1], cosine)):
                    radius = budget**0.5
                    # most parts lie near 0, which is in the middle of a cell
                    point = turned[:, dims][:, :GRID_DIMS] / (CELL_RADII * radius) + 0.5
                    reach = (1 + 1e-6) / CELL_RADII if seeking else 0.0
                    low, high = np.floor(point - reach).astype(np.int64), np.floor(point + reach).astype(np.int64)
                    for step in itertools.product((0, 1), repeat=point.shape[1]):
                        cell = low + np.array(step)
                        inside = np.flatnonzero((cell <= high).all(axis=1))
                        grid = pa.array([",".join(map(str, c)) for c in cell[inside].tolist()], pa.string())
                        taken = rows.take(pa.array(inside))
                        yield pa.RecordBatch.from_arrays([*taken.columns, pa.array([block] * len(inside), pa.int32()), grid], names=["id", "copies", "label", "vector", "block", "cell"])

    return run


def _joined(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node of each node's linked set, after ``left`` and ``right`` are linked, too."""
    while (apart := root[left] != root[right]).any():
        left, right = root[left[apart]], root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def _links(cosine: float):
    """Links between the seeking and the resident vectors of a tile, found in the first block that brings them together."""

    def run(seeking: pa.Table, resident: pa.Table) -> pa.Table:
        out = pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        if seeking.num_rows and resident.num_rows:
            a, b = (matrix(side["vector"]).astype(np.float64) for side in (seeking, resident))
            ids, others, copies = seeking["id"].to_numpy(), resident["id"].to_numpy(), resident["copies"].to_numpy()
            size_a, size_b = (np.linalg.norm(v, axis=1) for v in (a, b))
            turn, block, blocks = rotation(a.shape[1]), seeking["block"][0].as_py(), parts(a.shape[1], cosine)
            turned_a, turned_b = a / size_a[:, None] @ turn, b / size_b[:, None] @ turn
            dims, budget = blocks[block]
            x, y = turned_a[:, dims], turned_b[:, dims]
            square_x, square_y = (x**2).sum(axis=1), (y**2).sum(axis=1)
            nodes, at = np.unique(np.concatenate([ids, others]), return_inverse=True)
            links, linked_to, root = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), bool), np.arange(len(nodes))
            near = lambda i, j, part, most: ((turned_a[i, part] - turned_b[j, part])**2).sum(axis=1) <= most
            step = max(1, PAIRS // len(b))
            for start in range(0, len(a), step):
                rows = slice(start, start + step)
                close = square_x[rows, None] + square_y - 2 * x[rows] @ y.T <= budget + _SLACK
                i, j = np.nonzero(close & (ids[rows, None] != others))
                i += start
                first = near(i, j, dims, budget)
                for part, most in blocks[:block]:
                    first &= ~near(i, j, part, most)
                i, j = i[first], j[first]
                linked = np.einsum("ij,ij->i", a[i], b[j]) / (size_a[i] * size_b[j]) >= cosine
                i, j = i[linked], j[linked]
                left, right = at[i], at[len(ids) + j]
                np.add.at(links, left, copies[j])
                linked_to[left] = linked_to[right] = True
                root = _joined(root, left, right)
            out = pd.DataFrame({"id": nodes, "links": links, "root": nodes[root]})[linked_to]
        return pa.Table.from_pandas(out, preserve_index=False)

    return run


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal, non-null label whose cosine similarity is ``cosine`` or more.

    Returns ``id_col, n_links, component_id, kept`` with one row per input
    row: the number of other rows linked directly, the smallest id reachable
    over links (the row's own included), and whether the row carries it.  Null,
    zero and partly null or non-finite vectors are linked with nothing, and so
    are vectors of different lengths.
    """
    label = F.col(label_col).cast("string").alias("label")
    same = [F.xxhash64("vector", "label").alias("same"), F.xxhash64(F.lit(1), "vector", "label").alias("too")]
    rows = stored(usable_vectors(table, id_col, vector_col, label).where("label is not null").select("*", *same), "vectors")
    classes = stored(rows.groupBy("same", "too").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    heads = rows.join(classes.withColumnRenamed("first", "id"), ["id", "same", "too"]).select("id", "copies", "label", "vector")
    # single-precision vectors travel as they came; every sum is in double precision
    kind = "array<float>" if table.select(vector_col).dtypes[0][1] == "array<float>" else "array<double>"
    heads = stored(heads.dropDuplicates(["id", "label", "vector"]).withColumn("vector", F.col("vector").cast(kind)), "vector-heads")

    schema = f"id long, copies long, label string, vector {kind}, block int, cell string"
    key = F.xxhash64("label", F.size("vector"), "block", "cell").alias("key")
    seeking, resident = (heads.mapInArrow(_cells(cosine, s), schema).select("*", key) for s in (True, False))
    sizes = [side.select("key", F.size("vector").alias("n")).groupBy("key").agg(F.ceil(F.greatest(F.count("*") / TILE, F.sum("n") / TILE_VALUES)).cast("int").alias(name)) for side, name in ((seeking, "rows"), (resident, "columns"))]
    tiles = stored(sizes[0].join(sizes[1], "key"), "tiles")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    seeking = seeking.join(tiles, "key").select("id", "vector", "block", "key", own("rows").alias("row"), every("columns").alias("column"))
    resident = resident.join(tiles, "key").select("id", "vector", "copies", "key", every("rows").alias("row"), own("columns").alias("column"))
    tile = ["key", "row", "column"]
    found = seeking.groupBy(*tile).cogroup(resident.groupBy(*tile)).applyInArrow(_links(cosine), "id long, links long, root long")
    found = stored(found, "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    per_class = classes.withColumnRenamed("first", "id").join(links, "id", "left").join(groups, "id", "left").select(
        "same", "too", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    placed = rows.select("id", "same", "too").join(per_class, ["same", "too"]).select("id", "n_links", "component")
    out = table.select(F.col(id_col).cast("long").alias("id")).join(placed, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
