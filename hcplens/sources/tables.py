"""Readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hcplens.sources.schemas import CALLS, EMAIL, FEEDS, KOL, ROSTER, SALES, Feed, Table
from hcplens.workspace import run_concurrently


@dataclass(frozen=True)
class Market:
    """The five feeds of one market."""

    roster: DataFrame
    sales: DataFrame
    email: DataFrame
    calls: DataFrame
    kol: DataFrame

    def by_feed(self) -> dict[Feed, DataFrame]:
        """Map each feed definition to its DataFrame."""
        return {feed: getattr(self, feed.label) for feed in FEEDS}


def table_path(data_dir: str, table: Table) -> str:
    """Return the path to ``table``, which may be a single file or a directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table and validate it against its declared schema.

    The schema is inferred from the files, as an explicit one would read a missing column as nulls.
    """
    return table.conform(spark.read.parquet(table_path(data_dir, table)))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, table) for table in tables)
    )


def read_market(spark: SparkSession, data_dir: str) -> Market:
    """Read all five feeds."""
    return Market(*read_tables(spark, data_dir, *FEEDS))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, such as model coefficients.

    Arrow embeds the rows in the query plan; a plain list would start Python workers.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def scan_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all roster registrations and validate the schema."""
    return read_table(spark, data_dir, ROSTER)


def scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all weekly sales rows and validate the schema."""
    return read_table(spark, data_dir, SALES)


def scan_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all email events and validate the schema."""
    return read_table(spark, data_dir, EMAIL)


def scan_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all planned and actual call records and validate the schema."""
    return read_table(spark, data_dir, CALLS)


def scan_kol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all key opinion leader (KOL) event attendance rows and validate the schema."""
    return read_table(spark, data_dir, KOL)
