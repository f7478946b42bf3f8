"""Promotional adstock (carryover) and sales response regression."""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_of, any_row
from hcplens.functions.dates import quarter_number
from hcplens.functions.labels import is_opened, is_actual_call
from hcplens.functions.linear import determinant, dot, solve
from hcplens.plans.promotion.activity import (
    union_activity_feeds,
    get_sales_and_contacts,
    sum_activity,
)
from hcplens.plans.roster.canonical import active_hcps, build_canonical_roster
from hcplens.plans.timeline.bounds import SalesCalendar
from hcplens.sources.schemas import CALLS, EMAIL, ROSTER, SALES
from hcplens.sources.tables import Market, read_market, read_tables

WEEKLY_RETENTION = 0.8

MIN_OBSERVATIONS = 30

# Maps each predictor of quarterly sales to its coefficient column.
COEFFICIENTS = {"calls": "per_call", "opens": "per_open", "events": "per_kol_event"}
_VARIABLES = (*COEFFICIENTS, "sales")

# Predictors are treated as collinear if the determinant of their correlation matrix is below this.
_SINGULARITY_TOLERANCE = 1e-12

# A variance this small relative to the squared mean is treated as floating-point error.
_NOISE_TOLERANCE = 1e-24

_WEEK_SCHEMA = (
    "struct<week int, calls double, opens bigint, call_stock double, open_stock double>"
)


def compute_adstock(
    active_roster: DataFrame,
    email: DataFrame,
    calls: DataFrame,
    calendar: SalesCalendar,
    retention: float = WEEKLY_RETENTION,
) -> DataFrame:
    """Compute weekly calls, opens and their adstock per Active HCP.

    ``retention`` is the fraction of adstock carried over from the previous week. The recurrence
    runs only over an HCP's weeks with contact, an array bounded by the calendar length. Gap weeks
    are filled in last, with the decay applied in closed form.
    """
    contacts = (
        union_activity_feeds(
            email=email.filter(is_opened()), calls=calls.filter(is_actual_call())
        )
        .withColumn("week", calendar.week_no("day"))
        .filter(F.col("week").between(0, calendar.weeks - 1))
    )
    sorted_contacts = F.sort_array(
        F.collect_list(F.struct("week", "actual_calls", "opened"))
    )
    contact_weeks = (
        sum_activity(contacts, "hcp_id", "week")
        .groupBy("hcp_id")
        .agg(sorted_contacts.alias("contacts"))
    )

    def with_duration(adstock: Column, index: Column) -> Column:
        next_week = F.coalesce(
            F.get("stocks", index + 1)["week"], F.lit(calendar.weeks)
        )
        return adstock.withField("weeks", next_week - adstock["week"])

    age = F.col("age")
    return (
        active_roster.join(contact_weeks, "hcp_id", "left")
        .select(
            "hcp_id",
            _accumulate_adstock(F.coalesce("contacts", F.array()), retention).alias(
                "stocks"
            ),
        )
        .select("hcp_id", F.inline(F.transform("stocks", with_duration)))
        .filter("weeks > 0")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)))
        .select(
            "hcp_id",
            calendar.week_start(F.col("week") + age).alias("week_start"),
            F.when(age == 0, F.col("calls")).otherwise(0).alias("calls"),
            F.when(age == 0, F.col("opens")).otherwise(0).alias("opens"),
            (F.col("call_stock") * F.pow(retention, age)).alias("call_stock"),
            (F.col("open_stock") * F.pow(retention, age)).alias("open_stock"),
        )
    )


def _accumulate_adstock(contacts: Column, retention: float) -> Column:
    """Return the running adstock for each week in ``contacts``, after a zero entry for week 0."""

    def append_week(acc: Column, contact: Column) -> Column:
        previous = F.element_at(acc, -1)
        week = contact["week"]
        calls = contact["actual_calls"]
        opens = contact["opened"]
        decay_factor = F.pow(retention, week - previous["week"])
        adstocks = (
            calls + decay_factor * previous["call_stock"],
            opens + decay_factor * previous["open_stock"],
        )
        return F.array_append(
            acc, F.struct(week, calls, opens, *adstocks).cast(_WEEK_SCHEMA)
        )

    initial_state = F.struct(*[F.lit(0)] * 5).cast(_WEEK_SCHEMA)
    return F.aggregate(contacts, F.array(initial_state), append_week)


def build_quarterly_observations(market: Market) -> DataFrame:
    """Sum sales, calls, opens and KOL events for each HCP and quarter that has sales rows."""
    return (
        get_sales_and_contacts(market)
        .groupBy("hcp_id", quarter_number("day").alias("quarter_no"))
        .agg(
            F.sum("our_sales").alias("sales"),
            F.sum("actual_calls").alias("calls"),
            F.sum("opened").alias("opens"),
            F.sum("kol_rows").alias("events"),
            any_row(F.col("feed") == SALES.label).alias("has_sales"),
        )
        .filter("has_sales")
        .drop("has_sales")
    )


def fit_response(hcps: DataFrame, observations: DataFrame) -> DataFrame:
    """Fit an ordinary least squares regression of sales on the three channels, per specialty.

    The fit needs only means and covariances, which support partial aggregation, so a specialty's
    observations never have to be shuffled to a single partition.
    """
    pairs = combinations_with_replacement(sorted(_VARIABLES), 2)
    moments = (
        observations.join(hcps.select("hcp_id", "specialty"), "hcp_id")
        .groupBy("specialty")
        .agg(
            F.count("*").alias("observations"),
            *(F.avg(name).alias(f"mean_{name}") for name in _VARIABLES),
            *(F.covar_pop(x, y).alias(f"cov_{x}_{y}") for x, y in pairs),
        )
    )
    cov_matrix = [
        [_covariance(row, column) for column in COEFFICIENTS] for row in COEFFICIENTS
    ]
    sales_cov = [_covariance(name, "sales") for name in COEFFICIENTS]

    has_variance = all_of(
        _covariance(x, x) > (_mean(x) ** 2 + 1) * _NOISE_TOLERANCE for x in _VARIABLES
    )
    is_full_rank = (
        determinant(cov_matrix)
        > prod(_covariance(x, x) for x in COEFFICIENTS) * _SINGULARITY_TOLERANCE
    )
    can_fit = (F.col("observations") >= MIN_OBSERVATIONS) & has_variance & is_full_rank
    solution = (F.when(F.col("fits"), slope) for slope in solve(cov_matrix, sales_cov))

    slopes = [F.col(name) for name in COEFFICIENTS.values()]
    return (
        moments.withColumn("fits", can_fit)
        .withColumns(dict(zip(COEFFICIENTS.values(), solution)))
        .select(
            "specialty",
            "observations",
            (_mean("sales") - dot(slopes, map(_mean, COEFFICIENTS))).alias("intercept"),
            *slopes,
            F.try_divide(dot(slopes, sales_cov), _covariance("sales", "sales")).alias(
                "r_squared"
            ),
        )
    )


def _mean(variable: str) -> Column:
    return F.col(f"mean_{variable}")


def _covariance(x: str, y: str) -> Column:
    return F.col(f"cov_{min(x, y)}_{max(x, y)}")


def promotion_carryover(
    spark: SparkSession, data_dir: str, retention: float = WEEKLY_RETENTION
) -> DataFrame:
    """Return weekly call and email open adstock per Active HCP, for marketing mix models."""
    roster, sales, email, calls = read_tables(
        spark, data_dir, ROSTER, SALES, EMAIL, CALLS
    )
    return compute_adstock(
        active_hcps(roster), email, calls, SalesCalendar.of(sales), retention
    )


def promotion_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress quarterly sales on contacts by channel, per specialty. The fit is not causal."""
    market = read_market(spark, data_dir)
    return fit_response(
        build_canonical_roster(market.roster), build_quarterly_observations(market)
    )
