"""Collocations: phrases whose words meet more often than chance would have it.

Only the longest window at each word is counted, as columns of its first to last
word, padded where the piece of text ends.  A rollup over these columns then sums
the windows that share a beginning, which gives the counts of all shorter phrases.

Windows also end where two or three neighbours meet too rarely for any phrase with
them to count.  Two passes before find the frequent pairs, and the frequent triples
of such pairs, by hashes, and keep them in bitmaps of fixed size.  A bit may stand
for several runs: this lets some windows be longer than needed, and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.gated_network import spans
from shelfwise.llm.words import RunHasher, TextSlice, byte_slices, mix
from shelfwise.session import materialize

#: Bits of a bitmap of frequent runs (8 MB), and of one stored part.
RUN_BITS, PART_BITS = 1 << 26, 1 << 15

#: Bytes of text that are counted at once.
SLICE = 1 << 20

#: Bytes as they are read: A-Z in lower case, \x0A for what ends a piece, a space
#: for what stands between words.
_READ = np.arange(256, dtype=np.uint8)
_READ[ord("A") : ord("Z") + 1] += 32
_READ[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 0x0A
_READ[0x09] = 0x20


def collocations(
    docs: DataFrame, longest: int = 5, min_count: int = 100, covered_percent: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of
    two to ``longest`` words that occur ``min_count`` times or more.

    ``a`` counts the phrase, ``n`` all words.  A phrase is as strong as its weakest
    cut: ``score`` is the least ``1000 * a * n / (l * r)``, rounded down, over all
    cuts into two parts that occur ``l`` and ``r`` times.  A phrase gives way to a
    longer one that holds it and occurs ``covered_percent`` of its times or more.

    Phrases do not reach over ``. , ; : ! ?`` or line breaks.  A null text counts
    as empty, a null language as ``und``; repeated rows count as often as they
    occur."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    frequent = spark.sparkContext.broadcast([])
    for _ in range(2):
        frequent = spark.sparkContext.broadcast([*frequent.value, _frequent_runs(texts, frequent, min_count)])
    names = [f"w{i}" for i in range(1, longest + 1)]
    schema = "lang string, " + "".join(f"{name} string, " for name in names) + "n long"
    windows = texts.mapInArrow(lambda batches: _windows(batches, frequent.value, names), schema)

    size = F.lit(longest) - reduce(Column.__add__, (F.grouping(name) for name in names))
    # Summed before the rollup multiplies them: most windows are single words.
    windows = windows.groupBy("lang", *names).agg(F.sum("n").alias("n"))
    counts = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), size.cast("int").alias("size"), F.grouping("lang").alias("all"))
    words = F.array_compact(F.array(*names))
    # A beginning that reaches into the padding is a shorter phrase, counted as such.
    counts = counts.where((F.col("all") == 0) & (F.size(words) == F.col("size")) & ((F.col("size") == 0) | (F.col("n") >= min_count)))
    counts = materialize(counts.select("lang", words.alias("words"), "size", "n"))
    return _ranked(_strongest(counts, covered_percent), top)


def _strongest(counts: DataFrame, covered_percent: int) -> DataFrame:
    """Phrases with their weakest cuts, without those that longer ones cover."""
    joined = F.array_join("words", " ")
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    parts = counts.where("size > 0").select("lang", joined.alias("part"), F.col("n").alias("part_n"))
    phrases = counts.where("size > 1").select("lang", joined.alias("phrase"), "words", "size", F.col("n").alias("a"))

    # A longer phrase that covers this one holds one of a single word more that does.
    shorter = F.array(F.slice("words", F.lit(1), F.col("size") - 1), F.slice("words", F.lit(2), F.col("size") - 1))
    covers = phrases.where("size > 2").select("lang", F.explode(shorter).alias("inner"), F.col("a").alias("outer_a"))
    covers = covers.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("outer_a").alias("outer_a"))
    phrases = phrases.join(covers, ["lang", "phrase"], "left")
    phrases = phrases.where(F.coalesce(F.col("outer_a") * 100 < F.col("a") * covered_percent, F.lit(True)))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left, right = F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, F.col("size") - F.col("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(left, " ").alias("left"), F.array_join(right, " ").alias("right"))
    cuts = cuts.join(parts.selectExpr("lang", "part as left", "part_n as l"), ["lang", "left"])
    cuts = cuts.join(parts.selectExpr("lang", "part as right", "part_n as r"), ["lang", "right"])
    # One total a language.
    cuts = cuts.join(F.broadcast(totals), "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "total")}
    above, below = exact["a"] * exact["total"] * F.lit(1000).cast("decimal(4,0)"), exact["l"] * exact["r"]
    cuts = cuts.withColumn("above", above).withColumn("below", below).withColumn("score", F.expr("above div below"))
    weakest = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _frequent_runs(texts: DataFrame, shorter: Broadcast, min_count: int) -> np.ndarray:
    """Bitmap of the hashes of runs that occur ``min_count`` times or more; runs
    are a word longer than those of the last bitmap of ``shorter``."""
    counts = texts.mapInArrow(lambda batches: _run_counts(batches, shorter.value), "run long, n long")
    counts = counts.groupBy("run").agg(F.sum("n").alias("n"))
    bit = F.pmod("run", F.lit(RUN_BITS)) + 1  # Spark numbers bits from 1.
    bits = counts.where(F.col("n") >= min_count).select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
    bitmap = np.zeros(RUN_BITS // 8, np.uint8).reshape(-1, PART_BITS // 8)
    for row in bits.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


class Scanned(NamedTuple):
    """A slice of texts and, for each of its words, the language (an index into
    ``langs``) and whether the next word stands in the same piece."""

    part: TextSlice
    lang: np.ndarray
    langs: pa.Array
    beside: np.ndarray
    salt: np.ndarray

    def runs(self, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The runs that are a word longer than those of the last bitmap and may be
        frequent: their first words and hashes.  Also, for each bitmap, whether a
        frequent run begins at each word."""
        hashes, starts, possible = RunHasher(self.part.word_hash), [], self.beside
        for size, bitmap in enumerate([*frequent, None], 2):
            at = np.flatnonzero(possible)
            run = hashes(at, at + size) ^ self.salt[self.lang[at]]
            if bitmap is None:
                return at, run, starts
            bit = run.view(np.int64) % (len(bitmap) * 8)
            starts.append(np.zeros(len(self.lang), bool))
            starts[-1][at] = bitmap[bit >> 3] >> (bit & 7) & 1
            possible = starts[-1] & np.append(starts[-1][1:], False)


def _scanned(batch: pa.RecordBatch) -> Iterator[Scanned]:
    langs = batch["lang"].dictionary_encode()
    salt = mix(np.array([crc32(lang.as_py().encode()) for lang in langs.dictionary], np.uint64))
    for row, data, offsets in byte_slices(batch["text"], SLICE):
        part = TextSlice(_READ[data], offsets)
        if len(part.start):
            texts = part.row_of_word()
            ends = np.cumsum(part.data == 0x0A, dtype=np.int32)[part.start]
            beside = np.append((ends[1:] == ends[:-1]) & (texts[1:] == texts[:-1]), False)
            yield Scanned(part, langs.indices.to_numpy()[row : row + part.rows][texts], langs.dictionary, beside, salt)


def _run_counts(batches: Iterator[pa.RecordBatch], shorter: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for scanned in _scanned(batch):
            # Half of a hash is shorter to send, and can only raise a count.
            run, n = np.unique(scanned.runs(shorter)[1].astype(np.uint32), return_counts=True)
            yield pa.RecordBatch.from_pydict({"run": run.astype(np.int64), "n": n})


def _windows(batches: Iterator[pa.RecordBatch], frequent: list[np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts of the longest windows of each slice."""
    for batch in batches:
        for scanned in _scanned(batch):
            part, lang = scanned.part, scanned.lang
            pairs, triples = scanned.runs(frequent)[2]
            at, size = np.arange(len(lang)), 1 + pairs.astype(np.int64)
            for k in range(2, len(names)):
                # A window of k words grows if its last two and the next are frequent.
                size += (size == k) & triples[np.minimum(at + k - 2, len(at) - 1)]
            key = RunHasher(part.word_hash)(at, at + size) ^ scanned.salt[lang]
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            words = {name: _words(part, np.where(size[first] > k, first + k, -1)) for k, name in enumerate(names)}
            yield pa.RecordBatch.from_pydict({"lang": scanned.langs.take(pa.array(lang[first])), **words, "n": n})


def _words(part: TextSlice, words: np.ndarray) -> pa.Array:
    """The text of words; null for -1."""
    start, size = part.start[words], np.where(words < 0, 0, part.end[words] - part.start[words])
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(part.data[spans(start, size)])])
    return pc.if_else(pa.array(words >= 0), text, None)
