"""Score monitoring: persona change reasons, score drift and persona backtesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hcplens.functions.measures import sum_money
from hcplens.functions.text import concat_true_names
from hcplens.operators.joins import left_join_all
from hcplens.plans.persona.history import (
    previous_snapshot_value,
    score_snapshots,
    get_snapshot_dates,
)
from hcplens.plans.persona.rules import SCORES, STANDARD_RULES, RuleSet
from hcplens.plans.sales.features import sum_sales
from hcplens.plans.timeline.bounds import SalesCalendar
from hcplens.sources.tables import Market, read_market

# Scores are binned into 20-point bands; the first and last bands are open-ended.
BAND_WIDTH = 20
NUM_BANDS = 6

# By convention, a population stability index (PSI) above this warrants investigating the inputs.
PSI_THRESHOLD = 0.1


def explain_persona_changes(
    history: DataFrame, rulebook: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return each persona change with the inputs that rose above or fell below a threshold."""
    inputs = (*SCORES, "tenure_days")
    threshold_counts = history.withColumns(
        {name: rulebook.thresholds_passed(name) for name in inputs}
    )
    transitions = threshold_counts.select(
        "as_of_date",
        "hcp_id",
        previous_snapshot_value("persona").alias("from_persona"),
        F.col("persona").alias("to_persona"),
        *((F.col(name) - previous_snapshot_value(name)).alias(name) for name in inputs),
    )
    return (
        transitions.filter("from_persona != to_persona")
        .withColumn(
            "risen", concat_true_names({name: F.col(name) > 0 for name in inputs})
        )
        .withColumn(
            "fallen", concat_true_names({name: F.col(name) < 0 for name in inputs})
        )
        .drop(*inputs)
    )


def compute_score_psi(history: DataFrame) -> DataFrame:
    """Compute each score's population stability index between consecutive snapshots.

    Additive smoothing of 0.5 per band keeps the index finite when a band is empty.
    """
    band = F.least(
        F.greatest(F.floor(F.col("value") / BAND_WIDTH), F.lit(0)), F.lit(NUM_BANDS - 1)
    )
    shares = (
        (F.count_if(F.col("band") == band_index) + 0.5) / (F.count("*") + NUM_BANDS / 2)
        for band_index in range(NUM_BANDS)
    )
    distributions = (
        history.unpivot("as_of_date", list(SCORES), "score", "value")
        .withColumn("band", band)
        .groupBy("as_of_date", "score")
        .agg(
            F.count("*").alias("hcps"),
            F.avg("value").alias("mean_score"),
            F.array(*shares).alias("shares"),
        )
    )

    def compute_psi_term(current: Column, previous: Column) -> Column:
        return (current - previous) * F.ln(current / previous)

    previous_shares = F.lag("shares").over(
        Window.partitionBy("score").orderBy("as_of_date")
    )
    psi_terms = F.zip_with("shares", "earlier_shares", compute_psi_term)
    return (
        distributions.withColumn("earlier_shares", previous_shares)
        .withColumn(
            "stability_index",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x),
        )
        .withColumn("drifted", F.col("stability_index") > PSI_THRESHOLD)
        .drop("shares", "earlier_shares")
    )


def compute_next_quarter_outcomes(
    history: DataFrame, sales: DataFrame, calendar: SalesCalendar
) -> DataFrame:
    """Aggregate next-quarter sales by snapshot and persona.

    Quarters whose last week is not yet covered by the sales feed are excluded.
    ``sales_index`` is the persona's sales per HCP divided by overall sales per HCP.
    """
    previous_quarter_end = F.date_sub(F.trunc("week_start", "quarter"), 1)
    quarterly_sales = sum_sales(
        sales, "hcp_id", previous_quarter_end.alias("as_of_date")
    )
    is_covered = F.last_day(F.add_months("as_of_date", 3)) < F.date_add(
        calendar.last, 7
    )
    snapshot_window = Window.partitionBy("as_of_date")
    overall_per_hcp = F.sum("next_quarter_sales").over(snapshot_window) / F.sum(
        "hcps"
    ).over(snapshot_window)
    return (
        left_join_all(
            history.filter(is_covered), ["hcp_id", "as_of_date"], quarterly_sales
        )
        .groupBy("as_of_date", "persona")
        .agg(
            F.count("*").alias("hcps"),
            F.count_if("bought").alias("buying_hcps"),
            sum_money("ours").alias("next_quarter_sales"),
        )
        .withColumn("sales_per_hcp", F.col("next_quarter_sales") / F.col("hcps"))
        .withColumn("sales_index", F.try_divide("sales_per_hcp", overall_per_hcp))
    )


def _build_history(market: Market) -> DataFrame:
    return score_snapshots(market, get_snapshot_dates(market))


def persona_change_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each HCP's quarter-over-quarter persona changes for sales reps."""
    return explain_persona_changes(_build_history(read_market(spark, data_dir)))


def persona_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quarterly drift in each score's distribution to detect stale thresholds."""
    return compute_score_psi(_build_history(read_market(spark, data_dir)))


def persona_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well historical quarter-end personas predict next-quarter sales."""
    market = read_market(spark, data_dir)
    return compute_next_quarter_outcomes(
        _build_history(market), market.sales, SalesCalendar.of(market.sales)
    )
