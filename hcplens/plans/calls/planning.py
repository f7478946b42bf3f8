"""Next quarter's call plan: allocate each state's call capacity by market volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.labels import is_active
from hcplens.functions.measures import to_decimal_amount, integer_divide
from hcplens.operators.joins import left_join_all
from hcplens.operators.ordering import with_running_totals
from hcplens.plans.calls.attainment import sum_calls_in_window
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.plans.sales.ranking import join_sales_totals
from hcplens.plans.timeline.bounds import CALL_MONTHS, Lookback
from hcplens.sources.schemas import CALLS, KOL, ROSTER, SALES
from hcplens.sources.tables import read_tables


def allocate_calls(hcps: DataFrame) -> DataFrame:
    """Allocate each state's ``recent_calls`` to its Active HCPs in proportion to market volume.

    Rounding each share independently would not preserve the total, so this uses cumulative
    rounding: the running total of shares is floored and each HCP gets its increment. Every
    allocation is less than one call from the exact share, and a state's allocations sum to its
    capacity unless none of its Active HCPs has positive volume.
    """
    volume = F.zeroifnull(
        F.when(
            is_active() & (F.col("market_volume") > 0),
            to_decimal_amount("market_volume"),
        )
    )
    ranked = with_running_totals(
        hcps.select("hcp_id", "state", "status", "market_volume", "recent_calls"),
        {"volume": volume, "calls": F.col("recent_calls")},
        order_by=[F.desc("market_volume"), "hcp_id"],
        within=["state"],
    )
    capacity = F.greatest(F.floor("calls_overall"), F.lit(0))

    def cumulative_calls(cumulative_volume: Column) -> Column:
        return integer_divide(
            cumulative_volume * capacity, F.nullifzero("volume_overall")
        )

    allocation = cumulative_calls(F.col("volume")) - cumulative_calls(
        F.col("volume") - volume
    )
    return ranked.filter(is_active()).select(
        "hcp_id",
        "state",
        "market_volume",
        "recent_calls",
        capacity.alias("state_capacity"),
        F.zeroifnull(allocation).alias("proposed_calls"),
    )


def call_plan_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each state's average quarterly calls to its Active HCPs by market volume."""
    roster, sales, calls, kol = read_tables(spark, data_dir, ROSTER, SALES, CALLS, KOL)
    lookback = Lookback.of(sales, kol)
    volumes = join_sales_totals(build_canonical_roster(roster), sales, lookback)
    avg_quarterly_calls = F.zeroifnull("actual_calls_12m") / (CALL_MONTHS / 3)
    hcps = left_join_all(volumes, "hcp_id", sum_calls_in_window(calls, lookback))
    return allocate_calls(hcps.withColumn("recent_calls", avg_quarterly_calls))
