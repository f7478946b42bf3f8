"""Schema definitions for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


@dataclass(frozen=True, eq=False)
class Table:
    """An input table definition: a name and an ordered mapping of columns to Spark SQL types."""

    name: str
    columns: dict[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with exactly this table's columns and types, or raise `SchemaError`.

        Extra columns are dropped. Float and double columns accept any numeric type, and
        timezone-aware timestamps are converted to ``timestamp_ntz`` in UTC.
        """
        actual_types = {field.name.lower(): field.dataType for field in df.schema}
        missing = [column for column in self.columns if column not in actual_types]
        if missing:
            raise SchemaError(f"{self.name} lacks the columns {', '.join(missing)}")
        return df.select(
            *(self._converted(column, actual_types[column]) for column in self.columns)
        )

    def padded(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df``, filling missing ones with typed nulls."""
        missing = self.columns.keys() - df.columns
        null_columns = {
            column: F.lit(None).cast(self.columns[column]) for column in missing
        }
        return df.withColumns(null_columns).select(*self.columns)

    def _converted(self, column: str, actual: DataType) -> str | Column:
        expected = self.columns[column]
        if actual.simpleString() == expected:
            return column
        if expected in ("float", "double") and isinstance(actual, NumericType):
            return F.col(column).cast(expected).alias(column)
        if expected == "timestamp_ntz" and isinstance(actual, TimestampType):
            return F.convert_timezone(None, F.lit("UTC"), column).alias(column)
        raise SchemaError(
            f"{self.name}.{column} is {actual.simpleString()}, expected {expected}"
        )


@dataclass(frozen=True, eq=False)
class Feed(Table):
    """One of a market's five source feeds, provided as Parquet or CSV files."""

    label: str
    date_column: str
    file_prefixes: tuple[str, ...]


ROSTER = Feed(
    name="hcp_roster",
    columns={
        "hcp_id": "string",
        "hcp_name": "string",
        "city": "string",
        "state": "string",
        "specialty": "string",
        "employment_type": "string",
        "status": "string",
        "join_date": "date",
    },
    label="roster",
    date_column="join_date",
    file_prefixes=("roster", "hcp_roster", "hcp_demographics"),
)

SALES = Feed(
    name="weekly_sales",
    columns={
        "hcp_id": "string",
        "week_start": "date",
        "our_brand_sales": "double",
        "competitor_brand_sales": "double",
        "channel": "string",
    },
    label="sales",
    date_column="week_start",
    file_prefixes=("sales", "weekly_sales"),
)

EMAIL = Feed(
    name="email_activity",
    columns={
        "hcp_id": "string",
        "transaction_id": "string",
        "event_date": "timestamp_ntz",
        "activity_status": "string",
        "campaign_id": "string",
    },
    label="email",
    date_column="event_date",
    file_prefixes=("email",),
)

CALLS = Feed(
    name="field_calls",
    columns={
        "hcp_id": "string",
        "call_date": "date",
        "record_type": "string",
        "planned_calls": "float",
        "actual_calls": "float",
        "call_purpose": "string",
        "call_quarter": "string",
    },
    label="calls",
    date_column="call_date",
    file_prefixes=("calls", "field_calls"),
)

KOL = Feed(
    name="kol_events",
    columns={
        "hcp_id": "string",
        "event_id": "string",
        "event_type": "string",
        "event_date": "date",
        "title": "string",
        "venue": "string",
    },
    label="kol",
    date_column="event_date",
    file_prefixes=("kol",),
)

FEEDS = (ROSTER, SALES, EMAIL, CALLS, KOL)

CSV_LINES = Table(
    name="csv_lines",
    columns={
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
)

_CHANGE_COLUMNS = {"changed_at": "timestamp_ntz", "is_removed": "boolean"}

ROSTER_UPDATES = Table(
    name="roster_updates",
    columns={"update_id": "bigint", **_CHANGE_COLUMNS, **ROSTER.columns},
)

SALES_RESTATEMENTS = Table(
    name="sales_restatements",
    columns={"restatement_id": "bigint", **_CHANGE_COLUMNS, **SALES.columns},
)

CALL_EXPERIMENT = Table(
    name="call_experiment",
    columns={
        "enrolment_id": "bigint",
        "hcp_id": "string",
        "quarter_start": "date",
        "arm": "string",
    },
)

TERRITORY_ASSIGNMENTS = Table(
    name="territory_assignments",
    columns={
        "assignment_id": "bigint",
        "hcp_id": "string",
        "territory_id": "bigint",
        "valid_from": "date",
    },
)

SALES_REPS = Table(
    name="sales_reps",
    columns={
        "rep_id": "bigint",
        "rep_name": "string",
        "territory_id": "bigint",
        "quarterly_capacity": "int",
    },
)

CONSENT_EVENTS = Table(
    name="consent_events",
    columns={
        "consent_id": "bigint",
        "hcp_id": "string",
        "changed_at": "timestamp_ntz",
        "consent_status": "string",
    },
)

TABLES = (
    *FEEDS,
    CSV_LINES,
    ROSTER_UPDATES,
    SALES_RESTATEMENTS,
    CALL_EXPERIMENT,
    TERRITORY_ASSIGNMENTS,
    SALES_REPS,
    CONSENT_EVENTS,
)
