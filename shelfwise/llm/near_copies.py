"""Groups of near-duplicate documents, by the similarity of their word shingles.

Each distinct set of shingles is sketched by SetSketch registers: a register
holds the smallest of exponentially distributed values, one per shingle,
truncated to a power of :data:`BASE`.  Sketches of parts merge by taking the
larger registers.  Sets that agree in a whole band of registers are candidates,
a likelihood estimate over all registers and both set sizes sorts out the
unlike ones, and the rest are confirmed on their full sets.

A group of copies never turns into all its pairs.  Equal sets count once.  In
the first pass every set is compared with one pivot, the smallest id of the
buckets that it is in.  The second pass compares only sets of one bucket that
the first left in different groups, block by block, so no link that could join
two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.words import TextSlice, mix, slices
from shelfwise.session import materialize

#: With 32 bands of 5 registers, a pair at similarity 0.8 is missed with a
#: probability of 3 in a million, one at 0.9 with less than 1 in 10**12.
BANDS, BAND_SIZE = 32, 5
BASE = 1.001

#: A pair is dropped unconfirmed if its estimated similarity is this far below
#: the limit: five standard errors of the estimate.
MARGIN = 0.16

#: Shingles of one bucket's documents that one block holds, about.
BLOCK = 1 << 20

_random = np.random.default_rng(6)
_MASKS = _random.integers(0, 1 << 32, BANDS * BAND_SIZE, np.uint32)
_FACTORS = _random.integers(0, 1 << 31, BANDS * BAND_SIZE, np.uint32) * np.uint32(2) + np.uint32(1)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (smallest
    id that links lead to, itself included) and ``kept`` (true for that one).

    Two documents are linked if ``100 * shared >= percent * all`` for their sets
    of ``shingle``-word runs, A-Z read as a-z.  A text with fewer words has its
    whole word sequence as one shingle; a text without words, or a null one, has
    none and is linked with nothing.  Rows with a null id are left out.
    Repeated rows with one id are one document and give equal rows.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(
        texts.mapInArrow(lambda b: _sketch(b, shingle), "id long, n_shingles long, print1 long, print2 long, registers binary")
    )
    firsts = sketches.where("n_shingles > 0").groupBy("print1", "print2").agg(F.min("id").alias("first"))
    owners = sketches.join(firsts, ["print1", "print2"], "left")
    owners = materialize(owners.select("id", "n_shingles", F.coalesce("first", "id").alias("first")))
    distinct = sketches.where("n_shingles > 0").select("id", "n_shingles", "registers")
    distinct = distinct.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")

    bands = distinct.mapInArrow(_bands, "band long, id long")
    shared = bands.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = materialize(bands.join(shared, "band"))
    candidates = members.select("id").distinct()
    sketched = materialize(distinct.join(candidates, "id", "left_semi"))
    full = materialize(texts.join(candidates, "id", "left_semi").dropDuplicates(["id"]))

    pivots = members.where("id <> pivot").groupBy("id", "pivot").count()
    pairs = pivots.groupBy("id").agg(F.max_by("pivot", F.struct("count", -F.col("pivot"))).alias("b")).withColumnRenamed("id", "a")
    near = _with_both(pairs, sketched).mapInArrow(lambda b: _plausible(b, percent), "a long, b long")
    groups = connected_components(_confirmed(near, full, shingle, percent))

    more = _links_across(members, groups, sketched, full, shingle, percent)
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    found = owners.join(groups.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component", "first")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _with_both(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """``pairs`` with the other columns of ``table`` for either side."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(*(F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in table.columns)), side)
    return pairs


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs that are linked, judged on their full sets."""
    return _with_both(pairs, texts).mapInArrow(lambda b: _linked(b, shingle, percent), "a long, b long")


def _links_across(members: DataFrame, groups: DataFrame, sketched: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that join the groups found so far, sought within each bucket.

    Of buckets with the same members one is enough.  Large buckets are dealt in
    blocks, each pair of blocks being a task's work."""
    grouped = members.join(groups, "id", "left").join(sketched.select("id", "n_shingles"), "id")
    grouped = grouped.select("band", "id", F.coalesce("component", "id").alias("component"), "n_shingles")
    buckets = grouped.groupBy("band").agg(
        F.bit_xor(F.xxhash64("id")).alias("who"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"),
    )
    buckets = buckets.where("low < high").groupBy("who", "blocks").agg(F.min("band").alias("band"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = grouped.join(buckets, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("band", "id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    compared = dealt.join(texts, "id").groupBy("band", "low", "high").applyInArrow(
        lambda table: _joining_links(table, shingle, percent), "a long, b long"
    )
    return materialize(compared.distinct())


def _shingles(part: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: rows in ascending order, and hashes."""
    runs = part.windows(size)
    short = np.flatnonzero((part.n_words > 0) & (part.n_words < size))
    row, hashes = runs.row, runs.hash
    if len(short):
        first, n = part.first_word[short], part.n_words[short]
        whole = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            has = n > i
            whole[has] = mix(whole[has] * np.uint64(3) + part.word_hash[first[has] + i])
        row, hashes = np.concatenate([row, short]), np.concatenate([hashes, whole])
    _, firsts = np.unique(hashes ^ mix(np.arange(part.rows, dtype=np.uint64))[row], return_index=True)
    firsts = firsts[np.argsort(row[firsts], kind="stable")]
    return row[firsts], hashes[firsts]


def _all_shingles(texts: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for a whole column, which must not be empty."""
    rows, hashes = [], []
    for base, part in slices(texts, fold_case=True):
        row, found = _shingles(part, size)
        rows.append(base + row)
        hashes.append(found)
    return np.concatenate(rows), np.concatenate(hashes)


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for base, part in slices(batch["text"], fold_case=True):
            row, hashes = _shingles(part, size)
            n = np.bincount(row, minlength=part.rows)
            prints, registers = np.zeros((2, part.rows), np.uint64), np.zeros((part.rows, len(_MASKS)), np.uint16)
            filled = np.flatnonzero(n)
            if len(filled):
                starts = np.concatenate([[0], np.cumsum(n[filled])[:-1]])
                prints[0, filled] = np.add.reduceat(hashes, starts)
                prints[1, filled] = np.add.reduceat(mix(hashes), starts)
                registers[filled] = _registers((hashes >> np.uint64(32)).astype(np.uint32), starts)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"].slice(base, part.rows),
                    "n_shingles": n.astype(np.int64),
                    "print1": prints[0].view(np.int64),
                    "print2": prints[1].view(np.int64),
                    "registers": pa.array([r.tobytes() for r in registers], pa.binary()),
                }
            )


def _registers(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of each run of ``values`` that begins at ``starts``."""
    least = np.empty((len(starts), len(_MASKS)), np.uint32)
    drawn = np.empty_like(values)
    for i, (mask, factor) in enumerate(zip(_MASKS, _FACTORS)):
        np.bitwise_xor(values, mask, out=drawn)
        np.multiply(drawn, factor, out=drawn)
        least[:, i] = np.minimum.reduceat(drawn, starts)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(4000 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _as_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        registers = _as_matrix(batch["registers"]).reshape(len(batch), BANDS, BAND_SIZE).astype(np.uint64)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(batch), BANDS))
        for i in range(BAND_SIZE):
            key = mix(key * np.uint64(1 << 16) + registers[:, :, i])
        yield pa.RecordBatch.from_pydict({"band": key.ravel().view(np.int64), "id": np.repeat(batch["id"].to_numpy(), BANDS)})


def _may_reach(limit: float, size_a: np.ndarray, size_b: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Whether the likeliest similarity is at least ``limit``, given how many
    registers of a are above and below those of b.

    The likelihood is concave in the similarity, so its slope at ``limit``
    answers that without a search for the maximum."""
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    possible = np.minimum(share_a, share_b) / np.maximum(share_a, share_b) >= limit
    rate = (BASE - 1) / BASE

    def odds(only: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that one side's register is above, and minus its slope by
        what both share."""
        inside = 1 - np.maximum(only, 1e-9) * rate
        return -np.log(inside) / np.log(BASE), rate / inside / np.log(BASE)

    p_above, d_above = odds(share_a - share_b * limit)
    p_below, d_below = odds(share_b - share_a * limit)
    d_above, d_below = d_above * share_b, d_below * share_a
    equal = len(_MASKS) - above - below
    slope = equal * (d_above + d_below) / (1 - p_above - p_below) - above * d_above / p_above - below * d_below / p_below
    return possible & (slope >= 0)


def _plausible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        a, b = _as_matrix(batch["registers_a"]), _as_matrix(batch["registers_b"])
        sizes = batch["n_shingles_a"].to_numpy(), batch["n_shingles_b"].to_numpy()
        near = _may_reach(percent / 100 - MARGIN, *sizes, (a > b).sum(axis=1), (a < b).sum(axis=1))
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _joining_links(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links that suffice to join all groups of a block that links join."""
    row, hashes = _all_shingles(table["text"], size)
    ids, group = table["id"].to_numpy(), table["component"].to_numpy().copy()
    _, shingle, holders = np.unique(hashes, return_inverse=True, return_counts=True)
    sizes = np.bincount(row, minlength=len(ids))
    edges = np.concatenate([[0], np.cumsum(sizes)])
    # A text cannot share more than what anyone else here holds, too.
    hopeful = 100 * np.bincount(row[holders[shingle] > 1], minlength=len(ids)) >= percent * sizes
    groups, members = np.unique(group[hopeful], return_counts=True)
    rest = np.flatnonzero(hopeful & (group != groups[members.argmax()])) if len(groups) else []
    mine, found = np.zeros(len(holders), bool), []
    for i in rest:
        own = shingle[edges[i] : edges[i + 1]]
        mine[own] = True
        both = np.add.reduceat(mine[shingle], edges[:-1], dtype=np.int64)
        mine[own] = False
        linked = np.flatnonzero(hopeful & (100 * both >= percent * (sizes + sizes[i] - both)))
        for k in linked:
            if group[k] != group[i]:
                found.append((ids[i], ids[k]))
                group[group == group[k]] = group[i]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _linked(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            pairs = batch.slice(at, 256)
            keys, counts = [], []
            for side in ("text_a", "text_b"):
                row, hashes = _all_shingles(pairs[side], size)
                counts.append(np.bincount(row, minlength=len(pairs)))
                keys.append((hashes ^ mix(row.astype(np.uint64)), row))
            _, where, _ = np.intersect1d(keys[0][0], keys[1][0], assume_unique=True, return_indices=True)
            both = np.bincount(keys[0][1][where], minlength=len(pairs))
            linked = 100 * both >= percent * (counts[0] + counts[1] - both)
            yield pairs.select(["a", "b"]).filter(pa.array(linked))
