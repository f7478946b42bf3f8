"""Declarative persona rules with inclusive bounds, evaluated in order; the first match wins."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hcplens.functions.columns import all_of, count_true

SALES_SCORE = "sales_score"
EMAIL_SCORE = "email_engagement_score"
CALL_SCORE = "call_attainment_score"
KOL_SCORE = "kol_score"
SCORES = (SALES_SCORE, EMAIL_SCORE, CALL_SCORE, KOL_SCORE)
RULE_INPUTS = (*SCORES, "tenure_days", "low_flags_sum")

HIGH_PERFORMER = "High Performer"
UNKNOWN = "Unknown"
MIN_TENURE_DAYS = 180

Bounds = Mapping[str, float]

# Maps a score column to an offset added to every bound on that score.
Shifts = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A persona and the bounds an HCP must satisfy to match it. Nulls never satisfy a bound."""

    persona: str
    at_least: Bounds = field(default_factory=dict)
    at_most: Bounds = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_bounds(self.at_least, RULE_INPUTS)
        _validate_bounds(self.at_most, RULE_INPUTS)

    def is_met(self, shifts: Shifts | None = None) -> Column:
        """Return whether a row satisfies all bounds, ignoring rule precedence."""
        return all_of(
            [
                *_build_bound_conditions(self.at_least, ge, shifts),
                *_build_bound_conditions(self.at_most, le, shifts),
            ]
        )


@dataclass(frozen=True)
class RuleSet:
    """Ordered rules and the per-score thresholds at or below which a score is flagged as low."""

    rules: tuple[Rule, ...]
    low_up_to: Bounds

    def __post_init__(self) -> None:
        _validate_bounds(self.low_up_to, SCORES)
        if not self.rules or self.rules[-1].at_least or self.rules[-1].at_most:
            raise ValueError(
                "the last rule must have no bounds, so that everybody gets a persona"
            )

    @classmethod
    def from_json(cls, text: str) -> RuleSet:
        """Parse ``{"low_up_to": {...}, "rules": [{"persona", "at_least", "at_most"}, ...]}``."""
        config = json.loads(text)
        return cls(tuple(Rule(**rule) for rule in config["rules"]), config["low_up_to"])

    def to_json(self) -> str:
        """Serialise to the `from_json` format, for use as a template for market-specific rules."""
        return json.dumps(asdict(self), indent=2)

    def rule_for(self, persona: str) -> Rule:
        """Return the first rule that assigns ``persona``."""
        for rule in self.rules:
            if rule.persona == persona:
                return rule
        raise ValueError(f"no rule gives the persona {persona!r}")

    def thresholds_passed(self, column: str) -> Column:
        """Count the thresholds ``column`` has passed; values with equal counts match the same rules."""
        lower_bounds = {rule.at_least.get(column) for rule in self.rules}
        upper_bounds = {rule.at_most.get(column) for rule in self.rules} | {
            self.low_up_to.get(column)
        }
        reached = [F.col(column) >= bound for bound in lower_bounds - {None}]
        exceeded = [F.col(column) > bound for bound in upper_bounds - {None}]
        return count_true(reached + exceeded)

    def apply(self, scored: DataFrame, shifts: Shifts | None = None) -> DataFrame:
        """Set ``low_flags_sum``, ``rule_no`` (1-based) and ``persona`` on a scored DataFrame."""
        first_match = F.coalesce(
            *(
                F.when(rule.is_met(shifts), rule_no)
                for rule_no, rule in enumerate(self.rules, 1)
            )
        )
        personas = F.lit([rule.persona for rule in self.rules])
        return (
            scored.withColumn(
                "low_flags_sum",
                count_true(_build_bound_conditions(self.low_up_to, le, shifts)),
            )
            .withColumn("rule_no", first_match)
            .withColumn("persona", F.try_element_at(personas, "rule_no"))
        )


def _build_bound_conditions(
    bounds: Bounds, compare: Callable, shifts: Shifts | None
) -> list[Column]:
    shifts = shifts or {}
    return [
        compare(F.col(column), shifts[column] + bound if column in shifts else bound)
        for column, bound in bounds.items()
    ]


def _validate_bounds(bounds: Bounds, allowed: tuple[str, ...]) -> None:
    unknown = sorted(set(bounds) - set(allowed))
    if unknown:
        raise ValueError(
            f"cannot set a bound on {unknown}; choose from {list(allowed)}"
        )
    if not all(isinstance(bound, (int, float)) for bound in bounds.values()):
        raise ValueError(f"bounds must be numbers: {dict(bounds)}")


def make_score_bounds(sales: float, email: float, call: float, kol: float) -> Bounds:
    """Map each of the four score columns to its bound."""
    return dict(zip(SCORES, (sales, email, call, kol)))


# The agreed thresholds, in the order sales, email, call, KOL. The fifth rule is shadowed: any HCP
# matching it is low on all four scores and matches At Risk first (see the rule coverage report).
STANDARD_RULES = RuleSet(
    low_up_to=make_score_bounds(40, 30, 40, 0),
    rules=(
        Rule(UNKNOWN, at_most={"tenure_days": MIN_TENURE_DAYS - 1}),
        Rule(HIGH_PERFORMER, at_least=make_score_bounds(80, 60, 80, 60)),
        Rule(
            "Growth Potential",
            make_score_bounds(50, 40, 50, 20),
            make_score_bounds(79, 79, 79, 79),
        ),
        Rule("At Risk", at_least={"low_flags_sum": 2}),
        Rule("Low Engagement Stable", at_most=make_score_bounds(40, 20, 30, 20)),
        Rule(UNKNOWN),
    ),
)
