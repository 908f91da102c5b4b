"""Sales forecasts per store, family and day, with a test on known days.

A store's recent level of a family is scaled by what the day of the week, or a
national holiday, does to sales in the whole chain.  Levels are medians, and a
spike counts little towards the scale, so neither follows single odd days.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import exact_sum
from shelfwise.session import materialize

#: Days that are forecast, days of history that count, and daily sums that make a
#: store's level.
AHEAD, HISTORY, RECENT = 16, 365, 56

#: A daily sum counts as so many usual ones at most, and so many usual ones are
#: added to those of each kind of day, which matters where these are few.
MOST_TIMES, PRIOR_SUMS = 5.0, 3


def sales_forecast(lines: DataFrame, holidays: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Daily sales for the ``ahead`` days after the last date of ``lines`` (period
    ``future``), and for the last ``ahead`` known days from earlier ones alone
    (``holdout``), with what was sold.

    Covers each store and family that sold in the year before the period.
    ``holidays`` is the calendar with one row a date.  Without lines, the result
    is empty."""
    last = lines.agg(F.max("date")).first()[0]
    if last is None:
        last = datetime.date(1970, 1, 1)
    starts = {"holdout": last - datetime.timedelta(ahead - 1), "future": last + datetime.timedelta(1)}
    first = starts["holdout"] - datetime.timedelta(HISTORY)
    days = materialize(lines.where(F.col("date") >= F.lit(first)).groupBy("store_nbr", "family", "date").agg(exact_sum("sales").alias("sold")))

    national = holidays.where("national").select("date", F.lit(0).alias("holiday"))
    period = F.explode(F.array(*(F.struct(F.lit(name).alias("period"), F.lit(day).alias("start")) for name, day in starts.items())))
    history = days.select("*", period.alias("p")).select("store_nbr", "family", "date", "sold", "p.*")
    history = history.where(F.col("date").between(F.date_sub("start", HISTORY), F.date_sub("start", 1)))
    pair = Window.partitionBy("period", "store_nbr", "family")
    finite = F.when(F.abs("sold") < float("inf"), F.col("sold"))
    history = history.withColumn("usual", F.median(finite).over(pair)).withColumn("age", F.row_number().over(pair.orderBy(F.desc("date"))))
    history = materialize(_with_kind(history, national))
    effect = materialize(_effects(history))

    # Eight kinds of day in two periods.
    recent = history.where(F.col("age") <= RECENT).join(F.broadcast(effect), ["period", "kind"], "left")
    level = F.median(finite / F.coalesce("effect", F.lit(1.0))).alias("level")
    levels = recent.groupBy("period", "start", "store_nbr", "family").agg(level)

    dates = F.explode(F.sequence("start", F.date_add("start", ahead - 1))).alias("date")
    asked = _with_kind(levels.select("period", "store_nbr", "family", "level", dates), national)
    asked = asked.join(F.broadcast(effect), ["period", "kind"], "left")
    predicted = F.greatest(F.coalesce(F.col("level") * F.coalesce("effect", F.lit(1.0)), F.lit(0.0)), F.lit(0.0))
    found = asked.join(days, ["store_nbr", "family", "date"], "left")
    return found.select("period", "date", "store_nbr", "family", predicted.alias("predicted_sales"), F.col("sold").alias("actual_sales"))


def _with_kind(rows: DataFrame, national: DataFrame) -> DataFrame:
    """Adds ``kind``: the day of the week from 1, or 0 on national holidays."""
    return rows.join(F.broadcast(national), "date", "left").withColumn("kind", F.coalesce("holiday", F.dayofweek("date"))).drop("holiday")


def _effects(history: DataFrame) -> DataFrame:
    """``effect``: how many times their usual sales families have on days of one
    kind, compared with all days."""
    times = F.greatest(F.least(F.col("sold") / F.col("usual"), F.lit(MOST_TIMES)), F.lit(0.0))
    kinds = history.where("usual > 0").groupBy("period", "kind").agg(F.avg(times).alias("mean"), F.count("*").alias("n"))
    period = Window.partitionBy("period")
    kinds = kinds.withColumn("of_all", F.sum(F.col("mean") * F.col("n")).over(period) / F.sum("n").over(period))
    effect = (F.col("mean") * F.col("n") / F.col("of_all") + PRIOR_SUMS) / (F.col("n") + PRIOR_SUMS)
    return kinds.where("of_all > 0").select("period", "kind", effect.alias("effect"))
