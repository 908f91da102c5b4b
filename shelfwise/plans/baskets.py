"""Product families that sell together.

A basket is what one store sells on one day.  Each batch of baskets is a matrix of
baskets and families; its product with itself counts in how many baskets any two
families meet, so no pair is made for a basket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

#: Baskets in one matrix.
BLOCK = 4096


def families_sold_together(lines: DataFrame) -> DataFrame:
    """``days_both`` and ``lift`` of every two families, those that never meet
    included, with ``family_a`` before ``family_b``.

    A family sells on a store-day if a line of it has positive sales there.  A
    ``lift`` above 1 says that two families meet more often than by chance."""
    sold = lines.where("sales > 0").groupBy("date", "store_nbr").agg(F.collect_set("family").alias("families"))
    met = materialize(sold.select("families").mapInArrow(count_meetings, "family_a string, family_b string, n long"))
    met = materialize(met.groupBy("family_a", "family_b").agg(F.sum("n").alias("n")))

    # A family meets itself on each of its days, and the null one on every store-day.
    catalogue = met.where("family_a = family_b").agg(F.sort_array(F.collect_list(F.struct(F.col("family_a").alias("family"), F.col("n").alias("days")))).alias("all"))
    first = catalogue.select("all", F.posexplode("all").alias("place", "a"))
    pairs = first.select("a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("b"))
    pairs = pairs.select(F.col("a.family").alias("family_a"), F.col("b.family").alias("family_b"), F.col("a.days").alias("days_a"), F.col("b.days").alias("days_b"))
    both = met.where("family_a < family_b").withColumnRenamed("n", "days_both")
    found = pairs.join(both, ["family_a", "family_b"], "left").withColumn("days_both", F.coalesce("days_both", F.lit(0).cast("long")))
    found = found.withColumn("store_days", met.where("family_a is null").agg(F.max("n")).scalar())
    lift = F.col("days_both").cast("double") * F.col("store_days") / (F.col("days_a").cast("double") * F.col("days_b"))
    return found.withColumn("lift", lift)


def count_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Baskets with each two families, and with each one; a row without families
    counts all baskets."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            baskets = batch["families"].slice(start, BLOCK)
            names = pc.list_flatten(baskets).dictionary_encode()
            held = np.zeros((len(baskets), len(names.dictionary)), np.float32)
            held[pc.list_parent_indices(baskets).to_numpy(), names.indices.to_numpy()] = 1
            counts = held.T @ held  # Whole numbers up to BLOCK, which floats hold exactly.
            a, b = np.nonzero(counts)
            n = np.append(counts[a, b].astype(np.int64), len(baskets))
            none = pa.nulls(1, pa.string())
            taken = [pa.concat_arrays([names.dictionary.take(pa.array(i)), none]) for i in (a, b)]
            yield pa.RecordBatch.from_pydict({"family_a": taken[0], "family_b": taken[1], "n": n})
