"""The analysis report: all fourteen answers in one nested JSON document.

The wide table is reduced once to its two rollups, which are written under
the workspace; every answer is then computed from those small tables.  Each
answer becomes one column of a single-row document (lists of records for
rankings, records for single answers), assembled with scalar subqueries over
the tiny answer frames, and written as one UTF-8 JSON object.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import analyses
from shelfwise.plans.rollups import WideRollups
from shelfwise.sources.tables import next_version


def _ranked_list(df: DataFrame, *order: str) -> F.Column:
    """The rows of a small ranked answer as an ordered list of records."""
    key = F.struct(*[F.col(c) for c in order])
    shown = [c for c in df.columns if not c.startswith("_")]
    packed = df.select(F.struct(key.alias("_k"), F.struct(*shown).alias("_v")).alias("e"))
    return packed.agg(
        F.transform(F.sort_array(F.collect_list("e")), lambda e: e.getField("_v"))
    ).scalar()


def _record(df: DataFrame) -> F.Column:
    """A one-row answer as a record (null when the answer has no row)."""
    return df.agg(F.first(F.struct(*df.columns))).scalar()


def _sided(df: DataFrame) -> DataFrame:
    """Order key for a two-sided ranking: the top side first, each side in
    rank order (rank 1 is the most extreme row of its side)."""
    return df.withColumn("_side_order", F.when(F.col("side") == "top", 0).otherwise(1))


def _questions(a) -> dict:
    """Each question's answer, as a function of the rollups."""
    return {
        "family_share": lambda r: _ranked_list(a.family_share(r), "rank"),
        "store_ranking": lambda r: _ranked_list(_sided(a.store_ranking(r)), "_side_order", "rank"),
        "geo_leaders": lambda r: _ranked_list(a.geo_leaders(r), "level"),
        "annual_growth": lambda r: _ranked_list(a.annual_growth(r), "year"),
        "holiday_impact": lambda r: _record(a.holiday_impact(r)),
        "holiday_window_sales": lambda r: _ranked_list(
            _sided(a.holiday_window_sales(r)), "_side_order", "rank"
        ),
        "holiday_sensitivity": lambda r: _ranked_list(
            _sided(a.holiday_sensitivity(r)), "_side_order", "rank"
        ),
        "promotion_comparison": lambda r: _record(a.promotion_comparison(r)),
        "promotion_uplift": lambda r: _ranked_list(a.promotion_uplift(r), "rank"),
        "oil_sales_correlation": lambda r: _record(a.oil_sales_correlation(r)),
        "oil_sales_best_lag": lambda r: _record(a.oil_sales_best_lag(r)),
        "city_period_change": lambda r: _ranked_list(a.city_period_change(r), "rank"),
        "transactions_sales_correlation": lambda r: _record(a.transactions_sales_correlation(r)),
        "average_ticket": lambda r: _ranked_list(_sided(a.average_ticket(r)), "_side_order", "rank"),
    }


def answers(src: WideRollups) -> dict[str, F.Column]:
    """Each question's answer as a column expression over the rollups.
    The fourteen plans are independent, so they are built side by side."""
    questions = _questions(analyses)
    with ThreadPoolExecutor(max_workers=8) as pool:
        built = pool.map(lambda build: build(src), questions.values())
        return dict(zip(questions, built))


def report_document(spark: SparkSession, src: WideRollups) -> DataFrame:
    """One row, one column per question."""
    cols = [col.alias(name) for name, col in answers(src).items()]
    return spark.range(1).select(*cols)


def write_report(doc: DataFrame, path: str) -> str:
    """Write the document as one JSON object in one UTF-8 file, as the next
    version of the report at ``path``: a stop during the write leaves the last
    one in force.  Null answers are kept as nulls rather than dropped."""
    target = next_version(doc.sparkSession, path)
    writer = doc.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false")
    writer.option("encoding", "UTF-8").json(target)
    return target


def run_report(spark: SparkSession, wide: DataFrame, folder: str) -> DataFrame:
    """Roll up the wide table once, answer everything, write the report
    under ``folder/report`` and return the document as written."""
    rollups = WideRollups(wide).persist_to(f"{folder}/rollups")
    doc = report_document(spark, rollups)
    return spark.read.schema(doc.schema).json(write_report(doc, f"{folder}/report"))
