"""Treatment effect estimates for the randomised call experiments.

Each quarter, HCPs are randomly assigned a call plan above or below their usual one, so the
difference between arms is a causal effect of the calls. Pre-period sales are independent of the
assignment, so adjusting for them (CUPED) reduces variance without biasing the estimate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, sum_columns, total
from hcplens.functions.dates import quarter_number
from hcplens.functions.labels import is_actual_call
from hcplens.functions.measures import sum_money
from hcplens.operators.joins import broadcast_or_skew_join
from hcplens.plans.promotion.activity import union_activity_feeds
from hcplens.plans.timeline.bounds import SalesCalendar
from hcplens.sources.schemas import CALL_EXPERIMENT, CALLS, SALES
from hcplens.sources.tables import read_tables
from hcplens.workspace import materialise_as_table

ARMS = MORE, FEWER = "More", "Fewer"
TRIAL_MONTHS = 3


def compute_trial_outcomes(
    enrolments: DataFrame, sales: DataFrame, calls: DataFrame
) -> DataFrame:
    """Compute ``sales``, ``calls`` and ``baseline`` sales for each three-month trial.

    The baseline covers the preceding three months. Enrolments are deduplicated to one trial per
    HCP, start date and arm, regardless of their IDs.
    """
    start, day = F.col("quarter_start"), F.col("day")
    baseline_start, end = (
        F.add_months(start, months) for months in (-TRIAL_MONTHS, TRIAL_MONTHS)
    )
    in_baseline = (day >= baseline_start) & (day < start)
    in_trial = (day >= start) & (day < end)
    quarters = F.sequence(
        quarter_number(baseline_start), quarter_number(F.date_sub(end, 1))
    )
    daily_activity = (
        union_activity_feeds(sales, calls=calls.filter(is_actual_call()))
        .groupBy("hcp_id", "day")
        .agg(*sum_columns(["our_sales", "actual_calls"]))
        .withColumn("quarter", quarter_number("day"))
    )
    trial_keys = ["hcp_id", "quarter_start", "arm"]
    return (
        enrolments.filter(
            all_not_null("hcp_id", "quarter_start") & F.col("arm").isin(*ARMS)
        )
        .select(*trial_keys)
        .distinct()
        .withColumn("quarter", F.explode(quarters))
        .join(daily_activity, ["hcp_id", "quarter"], "left")
        .groupBy(*trial_keys)
        .agg(
            sum_money("our_sales", in_trial).alias("sales"),
            total("actual_calls", in_trial).alias("calls"),
            sum_money("our_sales", in_baseline).alias("baseline"),
        )
    )


def compare_arms(trials: DataFrame) -> DataFrame:
    """Compute quarterly differences in means (More minus Fewer) from `compute_trial_outcomes`.

    Adjusted sales are ``sales - slope * baseline``, using the quarter's least-squares slope.
    Differences are null if either arm is empty. The standard error is also null if either arm has
    only one trial.
    """
    trials = materialise_as_table(trials)
    slope = F.when(
        F.min("baseline") < F.max("baseline"), F.regr_slope("sales", "baseline")
    )
    slopes = trials.groupBy("quarter_start").agg(F.zeroifnull(slope).alias("slope"))

    def aggregate_by_arm(
        agg_func: Callable[[Column], Column], column: str
    ) -> list[Column]:
        return [agg_func(F.when(F.col("arm") == arm, F.col(column))) for arm in ARMS]

    def mean_difference(column: str) -> Column:
        more_mean, fewer_mean = aggregate_by_arm(F.avg, column)
        return more_mean - fewer_mean

    more_count, fewer_count = aggregate_by_arm(F.count, "hcp_id")
    variances = aggregate_by_arm(
        lambda sales: F.try_divide(F.var_samp(sales), F.count(sales)), "adjusted"
    )
    return (
        broadcast_or_skew_join(trials, slopes, ["quarter_start"])
        .withColumn("adjusted", F.col("sales") - F.col("slope") * F.col("baseline"))
        .groupBy("quarter_start")
        .agg(
            more_count.alias("more_hcps"),
            fewer_count.alias("fewer_hcps"),
            mean_difference("calls").alias("extra_calls"),
            mean_difference("sales").alias("extra_sales"),
            mean_difference("adjusted").alias("adjusted_extra_sales"),
            F.sqrt(sum(variances)).alias("standard_error"),
        )
    )


def call_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incremental calls and sales per experiment quarter started by the last sales date."""
    sales, calls, enrolments = read_tables(
        spark, data_dir, SALES, CALLS, CALL_EXPERIMENT
    )
    started_enrolments = enrolments.filter(
        F.col("quarter_start") <= SalesCalendar.of(sales).last
    )
    return compare_arms(compute_trial_outcomes(started_enrolments, sales, calls))
