"""Near-duplicate vectors, found by NN-descent over a neighbour graph.

Vectors are put in order by random-hyperplane signatures, and each is joined with
the best of those next to it; the more vectors there are, the more leading bits
neighbours share.  The graph is then refined: neighbours of one vector are likely
neighbours of each other, so every list of neighbours is compared with itself,
and each vector keeps the best it has met.  A fixed sample of vectors is compared
with all others to audit the recall; while links are missing there, refinement
goes on, with fresh signatures.

Lists are short, so in a dense group they are saturated: all members are links
and more would follow, also into other groups.  Links then only serve to find the
groups, and lists are enlarged to whole groups.  Dense groups that lie near
enough to each other to share a link are compared, and joined if they do; then
each group is compared with itself in blocks to count every link.  Equal vectors
are one vector with a weight throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.words import mix
from shelfwise.session import materialize

#: Orders of the vectors in each round, and bits of the signatures they follow.
TABLES, PLANES = 8, 62
#: Vectors next to each other in an order are compared in runs of twice this
#: length, each of which overlaps half of the next.
STEP = 32
#: Length of a neighbour list, and how many neighbours of each member a
#: comparison of one list passes on.
LIST, PASSED = 12, 3
#: Vectors of a group that are compared with each other in one task.
BLOCK = 2048

_EDGE = "a long, b long, similarity double"


class RecallError(RuntimeError):
    """Too many links are missing."""


def near_vector_groups(
    vectors: DataFrame,
    limit: float = 0.93,
    recall: float = 0.98,
    max_rounds: int = 6,
    audited: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors of the same label
    and length at a cosine of at least ``limit``), ``component_id`` (smallest id
    that links lead to, itself included) and ``kept`` (true for that one).

    Vectors that are null or zero, hold a null or a non-finite component, or have
    no label, are linked with nothing.  Rows with a null id are left out;
    repeated rows with one id count as separate vectors.  Raises
    :class:`RecallError` if after ``max_rounds`` less than ``recall`` of the links
    of ``audited`` vectors lie inside the groups found.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label")
    )
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull()).where(sound)
    classes = usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    owners = materialize(usable.join(classes, ["label", "vector"]).select("id", "first", "copies"))
    units = materialize(
        classes.select(F.col("first").alias("id"), F.xxhash64("label", F.size("vector")).alias("kind"), "vector", "copies").mapInArrow(
            _units, "id long, kind long, unit binary, copies long"
        )
    )

    truth = materialize(_audit_links(units, audited, limit))
    n_true = truth.count()
    graph, groups, n_missed = None, None, n_true
    for turn in range(max_rounds):
        met = _best(_neighbours_in_order(units, turn))
        graph = materialize(_refined(materialize(met if graph is None else _best(graph.union(met))), units))
        links = graph.where(F.col("similarity") >= limit).select("a", "b")
        groups = _joined(connected_components(links if groups is None else links.union(groups)), units, limit)
        missed = truth.join(groups.toDF("a", "of_a"), "a", "left").join(groups.toDF("b", "of_b"), "b", "left")
        n_missed = missed.where(F.col("of_a").isNull() | F.col("of_b").isNull() | (F.col("of_a") != F.col("of_b"))).count()
        if n_missed <= (1 - recall) * n_true:
            break
    else:
        raise RecallError(f"{n_missed} of {n_true} audited links are still missing after {max_rounds} rounds")

    if n_missed:  # The audit's own links are true ones, too.
        groups = materialize(connected_components(groups.toDF("a", "b").union(truth)))
    links = _count_links(groups, units, limit)
    result = rows.select("id").join(owners.distinct(), "id", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
    result = result.join(links.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component", "first", "id")
    n_links = F.coalesce(F.col("n_links"), F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    kept = (F.col("id") == component).alias("kept")
    return result.select(F.col("id").alias(id_col), n_links.alias("n_links"), component.alias("component_id"), kept)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist() if isinstance(column, pa.Array) else column)).reshape(len(column), -1)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for vector in batch["vector"]:
            x = vector.values.to_numpy()
            x = x / np.abs(x).max()
            units.append((x / np.sqrt(x @ x)).tobytes())
        columns = {"id": batch["id"], "kind": batch["kind"], "unit": pa.array(units, pa.binary()), "copies": batch["copies"]}
        yield pa.RecordBatch.from_pydict(columns)


def _neighbours_in_order(units: DataFrame, turn: int) -> DataFrame:
    """Every vector with the best of those next to it in each order."""
    place = ["order", "code", "id"]
    placed = units.mapInArrow(partial(_signatures, turn=turn), "order long, code long, id long, unit binary")
    return placed.repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(_compare_runs, _EDGE)


def _signatures(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
    """Place of every vector in the orders of a round, one for each table."""
    for batch in batches:
        kinds, ids = batch["kind"].to_numpy().view(np.uint64), batch["id"].to_numpy()
        sizes = np.array([len(unit.as_buffer()) for unit in batch["unit"]])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = batch["unit"].take(pa.array(rows))
            planes = np.random.default_rng([int(size), turn]).normal(size=(size // 8, TABLES * PLANES))
            sides = (_matrix(units) @ planes > 0).reshape(len(rows), TABLES, PLANES)
            codes = sides @ (1 << np.arange(PLANES))
            for table in range(TABLES):
                order = mix(kinds[rows] + np.uint64(table)).view(np.int64)
                yield pa.RecordBatch.from_pydict({"order": order, "code": codes[:, table], "id": ids[rows], "unit": units})


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order, ids, found = batch["order"].to_numpy(), batch["id"].to_numpy(), []
        bounds = [0, *(np.flatnonzero(np.diff(order)) + 1).tolist(), len(order)]
        for start, end in zip(bounds, bounds[1:]):
            if end - start > 1:
                units = _matrix(batch["unit"].slice(start, end - start))
                for at in range(0, max(end - start - STEP, 1), STEP):
                    run = slice(at, at + 2 * STEP)
                    found.append(_best_pairs(ids[start:end][run], units[run]))
        yield from _edges(found)


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["unit_a"], batch["unit_b"])
        cosine = [float(np.frombuffer(a.as_buffer()) @ np.frombuffer(b.as_buffer())) for a, b in pairs]
        yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"], "similarity": pa.array(cosine, pa.float64())})


def _best(edges: DataFrame) -> DataFrame:
    """The best LIST edges of each vector.  Spark applies the limit before the
    shuffle, too, so a vector that is everyone's neighbour stays cheap."""
    # One pair's cosine can differ in the last bit from one product to another.
    edges = edges.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("similarity"), "b"))
    return edges.withColumn("rank", rank).where(F.col("rank") <= LIST).drop("rank")


def _refined(graph: DataFrame, units: DataFrame) -> DataFrame:
    """Compares the neighbours of each vector, in either direction, with each
    other and with itself."""
    back = _best(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity"))
    own = graph.select("a", F.col("a").alias("b")).distinct()
    near = graph.select("a", "b").union(back.select("a", "b")).union(own).distinct()
    members = near.join(units.select(F.col("id").alias("b"), "unit"), "b")
    lists = members.groupBy("a").agg(F.collect_list(F.struct("b", "unit")).alias("near"))
    return _best(graph.union(back).union(lists.mapInArrow(_compare_lists, _EDGE)))


def _compare_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = (near.values for near in batch["near"])
        yield from _edges([_best_pairs(near.field("b").to_numpy(), _matrix(near.field("unit"))) for near in lists])


def _best_pairs(ids: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each vector with the PASSED nearest of the others."""
    cosine = units @ units.T
    np.fill_diagonal(cosine, -2)
    n = min(PASSED, len(ids) - 1)
    best = np.argpartition(-cosine, n - 1, axis=1)[:, :n] if n else np.zeros((len(ids), 0), int)
    return np.repeat(ids, n), ids[best].ravel(), np.take_along_axis(cosine, best, axis=1).ravel()


def _edges(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    if found:
        a, b, similarity = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_pydict({"a": a, "b": b, "similarity": similarity})


def _audit_links(units: DataFrame, audited: int, limit: float) -> DataFrame:
    """All links of a sample of bounded size, by comparison with every vector."""
    sample = units.orderBy(F.xxhash64("id")).limit(audited).toPandas()
    queries = {key: (rows["id"].to_numpy(), _matrix(rows["unit"])) for key, rows in sample.groupby("kind")}

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for kind, rows in frame.groupby("kind"):
                if kind in queries:
                    ids, asked = queries[kind]
                    i, k = np.nonzero(asked @ _matrix(rows["unit"]).T >= limit)
                    pairs = pd.DataFrame({"a": ids[i], "b": rows["id"].to_numpy()[k]})
                    yield pairs[pairs["a"] != pairs["b"]]

    return units.mapInPandas(compare, "a long, b long")


def _joined(groups: DataFrame, units: DataFrame, limit: float) -> DataFrame:
    """``groups`` with those made one that a link joins although the lists on
    both of its sides are full.

    Only groups of more than LIST vectors have full lists.  Each lies within some
    angle of its first vector, so most pairs are ruled out by the angle between
    these, and most members of the other pairs by theirs to the other group.
    """
    groups = materialize(groups)
    dense = groups.groupBy("component").count().where(F.col("count") > LIST).select("component")
    if len(dense.take(2)) < 2:
        return groups
    members = materialize(groups.join(dense, "component").join(units, "id").select("id", "component", "kind", "unit"))
    first = members.where("id = component").groupBy("component", "kind").agg(F.min("unit").alias("unit_b"))
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "similarity")))
    apart = members.join(first.drop("kind"), "component").select(F.col("id").alias("a"), F.col("component").alias("b"), F.col("unit").alias("unit_a"), "unit_b")
    reach = apart.mapInArrow(_similarities, _EDGE).groupBy(F.col("b").alias("component")).agg(F.max(angle).alias("reach"))
    first = materialize(first.join(reach, "component"))
    # Somewhat wider than the limit, against rounding.
    widest = math.acos(max(-1.0, min(1.0, limit))) + 1e-6

    def near(asks: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        between = np.arccos(np.clip(_matrix(asks["unit"]) @ _matrix(others["unit"]).T, -1, 1))
        close = between <= asks["reach"].to_numpy()[:, None] + others["reach"].to_numpy() + widest
        i, k = np.nonzero(close & (asks["id"].to_numpy()[:, None] != others["id"].to_numpy()))
        return pd.DataFrame({"component": asks["id"].to_numpy()[i], "b": others["id"].to_numpy()[k]})

    centres = first.select(F.col("kind").alias("team"), F.col("component").alias("id"), F.col("unit_b").alias("unit"), "reach")
    pairs = materialize(_by_blocks(centres, near, "component long, b long"))
    if pairs.isEmpty():
        return groups

    def link(asks: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        linked = _matrix(asks["unit"]) @ _matrix(others["unit"]).T >= limit
        linked &= asks["component"].to_numpy()[:, None] != others["component"].to_numpy()
        i, k = np.unravel_index(linked.argmax(), linked.shape)
        n = int(linked[i, k])  # One link is enough to join two groups.
        return pd.DataFrame({"a": asks["id"].to_numpy()[[i][:n]], "b": others["id"].to_numpy()[[k][:n]]})

    facing = members.join(pairs, "component").join(first.select(F.col("component").alias("b"), "unit_b"), "b")
    facing = facing.select(F.col("id").alias("a"), "b", F.col("unit").alias("unit_a"), "unit_b").mapInArrow(_similarities, _EDGE)
    facing = facing.join(reach.withColumnRenamed("component", "b"), "b").where(angle <= F.col("reach") + widest)
    facing = facing.select(F.col("a").alias("id"), "b").join(members, "id")
    team = F.xxhash64(F.least("component", "b"), F.greatest("component", "b")).alias("team")
    links = materialize(_by_blocks(facing.select(team, "id", "unit", "component"), link, "a long, b long"))
    return groups if links.isEmpty() else materialize(connected_components(groups.toDF("a", "b").union(links)))


def _count_links(groups: DataFrame, units: DataFrame, limit: float) -> DataFrame:
    """``(id, n_links)`` from a comparison of each group with itself."""

    def count(asks: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        linked = _matrix(asks["unit"]) @ _matrix(others["unit"]).T >= limit
        linked &= asks["id"].to_numpy()[:, None] != others["id"].to_numpy()
        return pd.DataFrame({"id": asks["id"], "n": linked @ others["copies"].to_numpy()})

    members = groups.withColumnRenamed("component", "team").join(units, "id").select("team", "id", "unit", "copies")
    return _by_blocks(members, count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def _by_blocks(members: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``compare`` returns for the rows of each ``team``, a pair of blocks at
    a time."""
    sizes = members.groupBy("team").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "team").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = placed.select(*members.columns, "own", other.alias("other"), F.lit(True).alias("asks"))
    held = placed.select(*members.columns, other.alias("own"), F.col("own").alias("other"), F.lit(False).alias("asks"))

    def pair(frame: pd.DataFrame) -> pd.DataFrame:
        asks, others = frame[frame["asks"]], frame[~frame["asks"]]
        return compare(asks, others) if len(asks) and len(others) else pd.DataFrame()

    # Dealt by pairs of blocks: the join has dealt them by team, which would leave
    # a large one to a single task.
    key = ["team", "own", "other"]
    return asking.union(held).repartition(*key).groupBy(*key).applyInPandas(pair, schema)
