"""Near-duplicates of embeddings: every pair of vectors with a cosine of ``COSINE`` or more, found exactly.

Two unit vectors with that cosine have a bounded squared distance.  Vectors are
rotated and their coordinates dealt into blocks, each with its share of that
bound: a pair whose blocks are all farther apart than their shares is farther
apart as a whole, so every pair to be found is within the share of one block at
least.  Each block is joined by range: its space is cut into cells, a vector is
at home in one cell of each block and visits all others that its share reaches,
and pairs within the share are verified by their cosine in double precision.

Rotated coordinates are rounded to whole numbers, and shares are widened by what
rounding can change.  Distances in a block are then exact in every task, so each
pair is counted in the first block that has it and nowhere else.  Pairs are
counted where they are found.  Only links that connect a group leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.near_copies import components
from tidewire.llm.storage import stored
from tidewire.session import input_table

COSINE = 0.95
BLOCKS = 4
CELL_COMPONENTS = 1 << 21  # vectors at home in a cell, times their length
SAMPLE = 8192
SCALE = 2000  # whole numbers up to this give exact sums of squares in single precision, up to 8,000 coordinates
TILE = 2048

_MOVED = "block int, cell bigint, part int, visits boolean, node bigint, n bigint, vector binary, place binary"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Each row divided by its length, in double precision."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # lengths of very large or small vectors stay finite
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Space:
    """How vectors are rotated, cut into blocks and dealt into cells.

    The rotation and the cuts come from a sample; they decide how much work
    there is, never which pairs are found.
    """

    dtype: str
    rotation: np.ndarray
    blocks: list[slice]
    reach: list[int]  # the largest squared distance of a pair within a block's share
    cuts: np.ndarray  # for each coordinate where its cells are cut
    levels: int  # how many coordinates of each block are cut

    def matrix(self, column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), self.dtype).reshape(len(column), -1)

    def placed(self, vectors: np.ndarray) -> np.ndarray:
        return np.rint(unit_rows(vectors) @ self.rotation * SCALE).astype("<i2")

    def homes(self, places: np.ndarray, block: int) -> np.ndarray:
        at = self._cut_coordinates(block)
        return ((places[:, at] >= self.cuts[at]) << np.arange(len(at))).sum(axis=1, dtype=np.int64)

    def visited(self, places: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for every cell that a row's share reaches, its home included."""
        at = self._cut_coordinates(block)
        rows, cells = np.arange(len(places)), self.homes(places, block)
        spent = np.zeros(len(places), np.int64)
        for level, coordinate in enumerate(at):
            value = places[rows, coordinate].astype(np.int64)
            cut = self.cuts[coordinate]
            across = spent + np.where(value >= cut, value - cut + 1, cut - value) ** 2
            near = across <= self.reach[block]
            rows = np.concatenate([rows, rows[near]])
            cells = np.concatenate([cells, cells[near] ^ (1 << level)])
            spent = np.concatenate([spent, across[near]])
        return rows, cells

    def _cut_coordinates(self, block: int) -> np.ndarray:
        at = self.blocks[block]
        return np.arange(at.start, min(at.stop, at.start + self.levels))


def make_space(sample: np.ndarray, n: int, cosine: float = COSINE, blocks: int = BLOCKS, cell_components: int = CELL_COMPONENTS) -> Space:
    """A space for ``n`` vectors like those in ``sample``."""
    length = sample.shape[1]
    units = unit_rows(sample)
    _, axes = np.linalg.eigh(units.T @ units)
    blocks = min(blocks, length)
    # The widest coordinates are dealt to all blocks in turn, so that each block can tell vectors apart.
    dealt = [np.arange(length)[::-1][b::blocks] for b in range(blocks)]
    bounds = np.cumsum([0, *map(len, dealt)]).tolist()
    rotation = axes[:, np.concatenate(dealt)]
    whole = 2 * (1 - cosine)
    reach = [int((SCALE * np.sqrt(whole * len(d) / length) + np.sqrt(len(d))) ** 2) + 1 for d in dealt]
    cuts = np.rint(np.median(units @ rotation, axis=0) * SCALE).astype(np.int64)
    levels = max(0, int(np.ceil(np.log2(max(1, n * length / cell_components)))))
    return Space(sample.dtype.str, rotation, [slice(*x) for x in zip(bounds, bounds[1:])], reach, cuts, levels)


def connecting(linked: np.ndarray) -> tuple[list[int], list[int], np.ndarray]:
    """As few of the links (row, column) in ``linked`` as connect the same, and a label for each row's group."""
    n_rows, n_columns = linked.shape
    free_rows, free_columns, label = np.ones(n_rows, bool), np.ones(n_columns, bool), np.arange(n_rows)
    from_rows: list[int] = []
    to_columns: list[int] = []
    for first in range(n_rows):
        if not free_rows[first]:
            continue
        free_rows[first], reached = False, [first]
        while reached:
            row = reached.pop()
            columns = np.flatnonzero(linked[row] & free_columns)
            if not len(columns):
                continue
            free_columns[columns] = False
            from_rows += [row] * len(columns)
            to_columns += columns.tolist()
            open_rows = np.flatnonzero(free_rows)
            through = linked[np.ix_(open_rows, columns)]
            near = through.any(axis=1)
            rows = open_rows[near]
            from_rows += rows.tolist()
            to_columns += columns[through[near].argmax(axis=1)].tolist()
            free_rows[rows], label[rows] = False, first
            reached += rows.tolist()
    return from_rows, to_columns, label


class _Rows:
    """Vectors of one cell in the forms that comparing needs."""

    def __init__(self, space: Space, batches: list[pa.RecordBatch]):
        self.node, self.n = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("node", "n"))
        self.units = unit_rows(np.concatenate([space.matrix(b.column("vector")) for b in batches]))
        places = np.concatenate([np.frombuffer(b"".join(b.column("place").to_pylist()), "<i2") for b in batches])
        places = places.reshape(len(self.node), -1).astype(np.float32)
        self.places = [places[:, at] for at in space.blocks]
        self.halves = [(p * p).sum(axis=1) / 2 for p in self.places]


class _Cell:
    """The vectors at home in a cell, and what was found for them."""

    def __init__(self, space: Space, cosine: float, block: int, batches: list[pa.RecordBatch]):
        self.space, self.cosine, self.block = space, cosine, block
        self.home = _Rows(space, batches)
        self.linked = np.zeros(len(self.home.node), np.int64)
        self.group = np.arange(len(self.home.node))
        self.links: list[tuple[np.ndarray, np.ndarray]] = []

    def _within(self, other: _Rows, rows, columns, block: int) -> np.ndarray:
        home = self.home
        product = home.places[block][rows] @ other.places[block][columns].T
        product -= home.halves[block][rows][:, None]
        product -= other.halves[block][columns]
        return product >= -self.space.reach[block] / 2

    def compare(self, other: _Rows) -> None:
        """Counts the links between the vectors at home and ``other``."""
        for at in range(0, len(self.home.node), TILE):
            for to in range(0, len(other.node), TILE):
                near = self._within(other, slice(at, at + TILE), slice(to, to + TILE), self.block)
                if near.any():
                    self._verify(other, near, at, to)

    def _verify(self, other: _Rows, near: np.ndarray, at: int, to: int) -> None:
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near = near[np.ix_(rows, columns)]
        rows, columns = rows + at, columns + to
        for earlier in range(self.block):
            near &= ~self._within(other, rows, columns, earlier)
        cosines = self.home.units[rows] @ other.units[columns].T
        # Sums in another order can differ in the last digit: what is so close is added up in one order.
        for i, j in np.argwhere(near & (np.abs(cosines - self.cosine) < 1e-12)):
            cosines[i, j] = (self.home.units[rows[i]] * other.units[columns[j]]).sum()
        near &= (cosines >= self.cosine) & (self.home.node[rows][:, None] != other.node[columns])
        if not near.any():
            return
        self.linked[rows] += (near @ other.n[columns].astype(np.float64)).astype(np.int64)
        self._connect(near, rows, other.node[columns])

    def _connect(self, near: np.ndarray, rows: np.ndarray, nodes: np.ndarray) -> None:
        """Keeps the links that connect what isn't connected yet.  Rows that are count as one."""
        order = np.argsort(self.group[rows], kind="stable")
        near, rows = near[order], rows[order]
        groups, first = np.unique(self.group[rows], return_index=True)
        a, b, label = connecting(np.logical_or.reduceat(near, first, axis=0))
        ends = np.r_[first[1:], len(rows)]
        members = [first[g] + int(near[first[g] : ends[g], c].argmax()) for g, c in zip(a, b)]
        self.links.append((self.home.node[rows[members]], nodes[b]))
        merged = np.arange(len(self.group))
        merged[groups] = groups[label]
        self.group = merged[self.group]

    def result(self) -> pa.RecordBatch:
        a, b = (np.concatenate(x) for x in zip(*self.links)) if self.links else (np.empty(0, np.int64),) * 2
        some = self.linked > 0
        nodes = np.concatenate([self.home.node[some], a])
        linked = np.concatenate([self.linked[some], np.zeros(len(a), np.int64)])
        other = pa.array(np.concatenate([np.zeros(some.sum(), np.int64), b]), mask=np.arange(len(nodes)) < some.sum())
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(linked), other], ["node", "linked", "other"])


def _distinct_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """The rows (vec_id, key) and their distinct vectors (key, node, n, smallest, vector)."""
    kind = "<f4" if rows.schema["embedding"].dataType.simpleString() == "array<float>" else "<f8"
    values = F.col("embedding").cast("array<float>" if kind == "<f4" else "array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    clean = rows.select(F.col("vec_id").cast("bigint"), F.when(usable, values).alias("values"))
    length = clean.agg(F.max(F.array_size("values"))).first()[0] or 0

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for values in batch.column(1):
                vector = np.zeros(length, kind)
                if values.is_valid:
                    vector[: len(values)] = values.values.to_numpy()
                vectors.append(vector.tobytes() if values.is_valid else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["vec_id", "vector"])

    vectors = stored(clean.mapInArrow(written, "vec_id bigint, vector binary").withColumn("key", F.sha2("vector", 256)), "vectors")
    same = vectors.where("key IS NOT NULL").groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("smallest"), F.first("vector").alias("vector")
    )
    return vectors.select("vec_id", "key"), stored(same.withColumn("node", F.monotonically_increasing_id()), "distinct"), kind


def _moved(placed: DataFrame, space: Space, cell_rows: int) -> DataFrame:
    """A row for each cell that a vector is at home in or visits.

    A cell with more than ``cell_rows`` vectors is split into parts; visitors go to each.
    """
    blocks = range(len(space.blocks))
    homes = placed.select(F.posexplode("homes").alias("block", "cell")).groupBy("block", "cell").count()
    parts = {(r["block"], r["cell"]): -(-r["count"] // cell_rows) for r in homes.collect()}  # a number for each cell

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in [whole.slice(at, TILE) for at in range(0, len(whole), TILE)]:
                places = np.frombuffer(b"".join(batch.column("place").to_pylist()), "<i2").reshape(len(batch), -1)
                node = batch.column("node").to_numpy()
                for block in blocks:
                    rows, cells = space.visited(places, block)
                    n_parts = np.array([parts.get((block, c), 0) for c in cells.tolist()], np.int64)
                    rows, cells, of = (np.repeat(x, n_parts) for x in (rows, cells, n_parts))
                    part = np.arange(len(rows)) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts)
                    at_home = (cells == space.homes(places, block)[rows]) & (part == node[rows] % of)
                    taken = batch.select(["node", "n", "vector", "place"]).take(pa.array(rows))
                    key = [pa.array(np.full(len(rows), block, np.int32)), pa.array(cells), pa.array(part.astype(np.int32)), pa.array(~at_home)]
                    yield pa.RecordBatch.from_arrays([*key, *taken.columns], [x.split()[0] for x in _MOVED.split(", ")])

    return placed.drop("homes").mapInArrow(sent, _MOVED)


def _found(moved: DataFrame, space: Space, cosine: float) -> DataFrame:
    """(node, linked, other): how many vectors each one is linked with in a cell, and links that connect them."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, cell = None, [], None

        def opened() -> _Cell:
            made = _Cell(space, cosine, current[0], waiting)
            made.compare(made.home)
            return made

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "cell", "part", "visits")])
            starts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), len(batch)]
            for at, stop in zip(starts, starts[1:]):
                if at == stop:
                    continue
                *key, visits = keys[:, at].tolist()
                if key != current:
                    if current is not None:
                        yield (cell or opened()).result()
                    current, waiting, cell = key, [], None
                rows = batch.slice(at, stop - at)
                if visits:
                    cell = cell or opened()
                    cell.compare(_Rows(space, [rows]))
                else:
                    waiting.append(rows)
        if current is not None:
            yield (cell or opened()).result()

    dealt = moved.repartition("block", "cell", "part").sortWithinPartitions("block", "cell", "part", "visits")
    return dealt.mapInArrow(compared, "node bigint, linked bigint, other bigint")


def similar_vectors(rows: DataFrame, cosine: float = COSINE, blocks: int = BLOCKS, cell_components: int = CELL_COMPONENTS) -> DataFrame:
    """Each row of ``rows`` (vec_id, embedding) with its links and its component.

    Two rows are linked if their cosine is ``cosine`` or more.  ``n_links`` is
    the number of other rows linked with a row, ``component_id`` the smallest
    vec_id that links reach from it (null if all are null), and ``kept`` tells
    whether that is its own.  Equal vectors are compared once and counted as
    often as they occur.  A vector that is null, zero or empty, or holds a null,
    NaN or infinite component, has no links.  A shorter vector counts as
    continued with zeros.  Rows with equal ids are vectors of their own; other
    columns are ignored.  Eager: links are stored when called.
    """
    ids, distinct, kind = _distinct_vectors(rows)
    n = distinct.count()
    if n:
        sample = [r["vector"] for r in distinct.orderBy("key").limit(SAMPLE).select("vector").collect()]
        matrix = np.frombuffer(b"".join(sample), kind).reshape(len(sample), -1)
        space = make_space(matrix, n, cosine, blocks, cell_components)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = space.placed(space.matrix(batch.column("vector")))
                homes = np.stack([space.homes(places, b) for b in range(len(space.blocks))], axis=1)
                columns = [*batch.columns, pa.array([p.tobytes() for p in places]), pa.array(homes.tolist(), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "place", "homes"])

        placed = distinct.select("node", "n", "vector").mapInArrow(place, "node bigint, n bigint, vector binary, place binary, homes array<bigint>")
        moved = _moved(stored(placed, "placed"), space, max(TILE, cell_components // matrix.shape[1]))
        found = stored(_found(moved, space, cosine), "found")
    else:
        found = distinct.select("node", F.lit(0).cast("bigint").alias("linked"), F.col("node").alias("other"))

    counts = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    pairs = found.where("other IS NOT NULL").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    rooted = distinct.drop("vector").join(counts, "node", "left").join(components(pairs), "node", "left")
    rooted = stored(rooted.withColumn("root", F.coalesce("root", "node")), "rooted")
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    per_vector = rooted.join(smallest, "root").select("key", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable"))
    return ids.join(per_vector, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicates among all embeddings."""
    return similar_vectors(input_table(spark, tables, "embeddings"))
