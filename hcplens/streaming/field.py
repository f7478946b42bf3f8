"""Streaming field performance metrics: call attainment and sales by specialty."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, sum_columns
from hcplens.functions.labels import is_actual_call
from hcplens.functions.measures import brand_share, round_to_cents
from hcplens.operators.joins import union_by_name
from hcplens.plans.calls.attainment import (
    call_total_aggregates,
    filter_planned_and_actual_calls,
    with_attainment,
)
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.sales.features import sum_sales
from hcplens.sources.schemas import CALLS, ROSTER, SALES
from hcplens.sources.stored import KeyedTable
from hcplens.sources.tables import read_table
from hcplens.streaming.deliveries import (
    process_available_batches,
    process_available_updates,
    read_deliveries,
)
from hcplens.workspace import materialise, new_run_dir, run_concurrently

WINDOW_WEEKS = 4


def compute_running_attainment(calls: DataFrame) -> DataFrame:
    """Compute attainment and the last actual call date per HCP and ``call_quarter``.

    Planned and actual call records may arrive in either order.
    """
    last_call_date = F.max(F.when(is_actual_call(), F.col("call_date")))
    attainment = with_attainment(
        filter_planned_and_actual_calls(calls)
        .filter(all_not_null("call_quarter"))
        .groupBy("hcp_id", "call_quarter")
        .agg(*call_total_aggregates("quarter"), last_call_date.alias("last_call_date"))
    )
    return attainment.select(
        *attainment.drop("last_call_date").columns, "last_call_date"
    )


class SegmentSales:
    """Sales per specialty over four-week sliding windows that start every Monday.

    The stored totals are the only state. Keeping them in a table instead of the state store lets
    each batch be pre-aggregated by HCP and week before the roster join, so only the specialty
    totals are exploded into their four windows.
    """

    KEY = ("window_start", "specialty")
    TOTALS = ("sales_rows", "our_sales", "competitor_sales")

    def __init__(self, spark: SparkSession, output_dir: str, hcps: DataFrame) -> None:
        schema = (
            "window_start date, specialty string, sales_rows bigint, our_sales double,"
            " competitor_sales double"
        )
        self._table = KeyedTable(spark, f"{output_dir}/segment_sales", schema, self.KEY)
        self._specialties = materialise(hcps.select("hcp_id", "specialty"))

    def add(self, batch_name: str, sales: DataFrame) -> None:
        """Add a batch of sales rows to the running window totals."""
        week_start = F.trunc("week_start", "week").alias("monday")
        batch_totals = (
            sum_sales(sales.filter(all_not_null("week_start")), "hcp_id", week_start)
            .withColumnsRenamed(
                {"ours": "our_sales", "competitors": "competitor_sales"}
            )
            .join(self._specialties, "hcp_id", "left")
            .groupBy("monday", "specialty")
            .agg(*sum_columns(self.TOTALS))
            .withColumn("weeks_in", F.explode(F.lit(list(range(WINDOW_WEEKS)))))
            .withColumn("window_start", F.date_sub("monday", F.col("weeks_in") * 7))
        )
        totals = (
            union_by_name([batch_totals, self._table.read()])
            .groupBy(*self.KEY)
            .agg(*sum_columns(self.TOTALS))
        )
        self._table.replace(batch_name, totals)

    def read(self) -> DataFrame:
        """Read the current totals, rounded to cents, with brand share per window and specialty."""
        return (
            self._table.read()
            .withColumns(
                {
                    column: round_to_cents(column)
                    for column in ("our_sales", "competitor_sales")
                }
            )
            .withColumn("brand_share", brand_share("our_sales", "competitor_sales"))
        )


def stream_call_attainment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update quarterly call attainment so shortfalls show before the quarter ends."""
    output_dir = output_dir or new_run_dir(spark, "stream_call_attainment")
    attainment = compute_running_attainment(
        read_deliveries(spark, data_dir, CALLS, output_dir)
    )
    key_columns = ["hcp_id", "call_quarter"]
    table = KeyedTable(
        spark, f"{output_dir}/attainment", attainment.schema, key_columns
    )
    process_available_updates(attainment, output_dir, table.upsert)
    return table.read()


def stream_segment_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update four-week sales and brand share for each specialty."""
    output_dir = output_dir or new_run_dir(spark, "stream_segment_sales")
    hcps = build_canonical_roster(read_table(spark, data_dir, ROSTER))
    segment_sales, sales = run_concurrently(
        spark,
        partial(SegmentSales, spark, output_dir, hcps),
        partial(read_deliveries, spark, data_dir, SALES, output_dir),
    )
    process_available_batches(sales, output_dir, segment_sales.add)
    return segment_sales.read()
