"""Monthly activity totals per HCP, updated incrementally so reports avoid rescanning raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hcplens.functions.measures import round_to_cents
from hcplens.operators.joins import union_by_name
from hcplens.plans.promotion.activity import (
    ACTIVITY_FEEDS,
    AMOUNTS,
    union_activity_feeds,
    sum_activity,
)
from hcplens.sources.stored import (
    MONTH,
    MonthlyTable,
    collect_distinct_dates,
    with_month,
)
from hcplens.streaming.deliveries import process_available_batches, read_all_deliveries
from hcplens.workspace import new_run_dir


class ActivityStore:
    """Totals per HCP and month, stored unrounded to avoid rounding drift across batches."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        amounts_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in AMOUNTS.items()
        )
        schema = f"hcp_id string, {MONTH} date, {amounts_ddl}"
        self.table = MonthlyTable(spark, f"{base_dir}/monthly_activity", schema)

    def add(self, batch_id: str, activity_df: DataFrame) -> None:
        """Merge one batch of `union_activity_feeds` rows into the affected monthly totals."""
        incoming_df = with_month(activity_df, "day")
        existing_df = self.table.read_months(collect_distinct_dates(incoming_df, MONTH))
        self.table.replace_months(
            batch_id,
            sum_activity(union_by_name([existing_df, incoming_df]), "hcp_id", MONTH),
        )

    def read(self) -> DataFrame:
        """Return the current totals, with sales rounded to cents."""
        sales_cols = ("our_sales", "competitor_sales")
        return self.table.read().withColumns(
            {name: round_to_cents(name) for name in sales_cols}
        )


def monthly_activity_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load unprocessed batches from the four activity feeds and return the monthly totals."""
    output_dir = output_dir or new_run_dir(spark, "monthly_activity_store")
    store = ActivityStore(spark, output_dir)
    feed_dfs = read_all_deliveries(spark, data_dir, ACTIVITY_FEEDS, output_dir)
    process_available_batches(union_activity_feeds(*feed_dfs), output_dir, store.add)
    return store.read()
