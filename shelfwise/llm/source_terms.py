"""How the word use of sources differs within each language.

Arrow kernels lower-case and split whole texts, encode the words and count them
per language and source, so no Python object is made for a word.  Merged counts
are dealt into shards of terms; each compares all sources of a language on its
terms, column by column, and the shards' sums make the divergences.  All
arithmetic is on whole numbers, so results do not depend on the order of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

#: Terms are runs of other characters than these: letters, and all beyond ASCII.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: Shares of a text are whole numbers of this.
SCALE = 10**9

#: Characters that are split at once, counts in a shard, and cells of a block of
#: sources and terms, about.
SLICE_CHARS, SHARD_ROWS, BLOCK = 8 << 20, 500_000, 1 << 20

_COUNTS = "lang string, source string, term string, n long, docs long"
_FOUND = "lang string, source string, part string, item string, value long"


def source_divergence(
    docs: DataFrame, min_docs: int = 3, top: int = 200, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of a language.

    Each source, and the language as a whole, gives each term that at least
    ``min_docs`` of the language's documents hold a share, smoothed by one
    occurrence.  A term counts with the squared difference of two shares, divided
    by the second.  Part ``pair`` compares the source with each ``item``, another
    source of the language, over all terms.  Part ``term`` lists the ``top`` terms
    that the source uses more than the language does.

    Null texts, languages and sources count as empty ones.  Sources without terms
    are compared, too.  Repeated rows count as often as they occur."""
    columns = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    counts = docs.select(*columns).mapInArrow(count_terms, _COUNTS)
    counts = materialize(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    # At most one row for each source of the language.
    same_term = Window.partitionBy("lang", "term")
    kept = counts.where("term is not null").select("lang", "source", "term", "n", F.sum("docs").over(same_term).alias("in_docs"), F.sum("n").over(same_term).alias("of_lang"))
    kept = materialize(kept.where(F.col("in_docs") >= min_docs).drop("in_docs"))

    sources = counts.where("term is null").select("lang", "source")
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    sources = sources.join(sums, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    shards = 1 + kept.count() // SHARD_ROWS
    dealt = kept.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    everywhere = sources.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(lambda terms, others: compare_sources(terms, others, top), _FOUND)

    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.union(found.where("part = 'term'")).withColumn("rank", F.row_number().over(best))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source; a row
    without a term for each of these."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            limit = (ends[start - 1] if start else 0) + SLICE_CHARS
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield from _count_slice(batch.slice(start, stop - start))
            start = stop


def _count_slice(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), BETWEEN_TERMS)
    row, terms = pc.list_parent_indices(words), pc.list_flatten(words).dictionary_encode()
    found = pa.table({"row": row, "term": terms.indices}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    keys = {name: batch[name].dictionary_encode() for name in ("lang", "source")}
    columns = {name: key.indices.take(found["row"]) for name, key in keys.items()}
    grouped = pa.table({**columns, "term": found["term"], "n": found["count_all"]}).group_by([*keys, "term"], use_threads=False)
    grouped = grouped.aggregate([("n", "sum"), ("n", "count")])
    decoded = {name: key.dictionary.take(grouped[name]) for name, key in {**keys, "term": terms}.items()}
    counted = pa.table({**decoded, "n": grouped["n_sum"], "docs": grouped["n_count"]})
    yield from counted.filter(pc.not_equal(counted["term"], "")).to_batches()
    groups = pa.table({name: batch[name] for name in keys}).group_by(list(keys), use_threads=False).aggregate([])
    nothing = pa.array([0] * len(groups), pa.int64())
    yield from groups.append_column("term", pa.nulls(len(groups), pa.string())).append_column("n", nothing).append_column("docs", nothing).to_batches()


def share(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(SCALE * (n + 1) / total)`` by long division, three digits a
    step, so that no product leaves 64 bits."""
    result, rest = np.divmod(n + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        result = result * 1000 + digits
    return result + 1


def compare_sources(terms: pa.Table, others: pa.Table, top: int) -> pa.Table:
    """Divergences over one shard of a language's terms: sums for each pair of its
    sources, and each source's ``top`` terms."""
    if not len(others):
        return pa.table({name: [] for name in ("lang", "source", "part", "item", "value")}, _found_schema())
    lang, names = others["lang"][0].as_py(), others["source"]
    size = np.maximum(others["total"].to_numpy() + others["terms"].to_numpy(), 1)
    lang_size = max(others["lang_total"][0].as_py() + others["terms"][0].as_py(), 1)
    source = pc.index_in(terms["source"], names).to_numpy()
    encoded = terms["term"].combine_chunks().dictionary_encode()
    term, n = encoded.indices.to_numpy(), terms["n"].to_numpy()
    own = share(n, size[source])

    sums = np.zeros((len(names), len(names)), np.int64)
    absent = share(np.zeros(len(names), np.int64), size)
    order = np.argsort(term, kind="stable")
    width = max(1, BLOCK // len(names))
    for first in range(0, len(encoded.dictionary), width):
        last = min(first + width, len(encoded.dictionary))
        some = order[np.searchsorted(term[order], first) : np.searchsorted(term[order], last)]
        shares = np.repeat(absent[:, None], last - first, axis=1)
        shares[source[some], term[some] - first] = own[some]
        for i in range(len(names)):
            sums[i] += ((shares[i] - shares) ** 2 // shares).sum(axis=1)
    left, right = np.nonzero(~np.eye(len(names), dtype=bool))
    pairs = {"source": names.take(left), "item": names.take(right), "value": pa.array(sums[left, right])}

    usual = share(terms["of_lang"].to_numpy(), lang_size)
    more = np.flatnonzero(own > usual)
    value = (own[more] - usual[more]) ** 2 // usual[more]
    places = pa.table({"source": pa.array(source[more]), "value": pa.array(value), "item": terms["term"].take(more)})
    order = pc.sort_indices(places, [("source", "ascending"), ("value", "descending"), ("item", "ascending")]).to_numpy()
    ordered = source[more][order]
    best = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < top]
    listed = {"source": names.take(source[more][best]), "item": places["item"].take(best), "value": places["value"].take(best)}
    parts = [
        pa.table({"lang": pa.array([lang] * len(x["value"]), pa.string()), "part": pa.array([part] * len(x["value"]), pa.string()), **x})
        for part, x in (("pair", pairs), ("term", listed))
    ]
    return pa.concat_tables(part.select(_found_schema().names).cast(_found_schema()) for part in parts)


def _found_schema() -> pa.Schema:
    return pa.schema([(name, pa.string()) for name in ("lang", "source", "part", "item")] + [("value", pa.int64())])
