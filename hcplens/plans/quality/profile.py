"""Column profiling for multiple tables, with a single scan per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import all_not_null, total
from hcplens.operators.joins import union_by_name
from hcplens.sources.schemas import Table
from hcplens.sources.tables import read_market, create_small_dataframe


def profile_columns(
    spark: SparkSession, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Compute row, null, exact distinct and padded counts and max string length per column."""
    columns = [(table.name, column) for table in tables for column in table.columns]

    def unpivot(table: Table, df: DataFrame) -> DataFrame:
        value_structs = (
            _to_value_struct(columns.index((table.name, column)), column, data_type)
            for column, data_type in table.columns.items()
        )
        return df.select(F.inline(F.array(*value_structs)))

    has_value = all_not_null("text") | all_not_null("number") | all_not_null("time")
    column_stats = (
        union_by_name(unpivot(table, df) for table, df in tables.items())
        .groupBy("column_no", "text", "number", "time")
        .count()
        .groupBy("column_no")
        .agg(
            total("count").alias("row_count"),
            total("count", where=~has_value).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            total("count", where=F.trim("text") != F.col("text")).alias("padded_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    column_lookup = create_small_dataframe(
        spark,
        [
            (column_no, *qualified_name)
            for column_no, qualified_name in enumerate(columns)
        ],
        "column_no int, table_name string, column_name string",
    )
    return (
        column_lookup.join(column_stats, "column_no", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "padded_count"])
        .drop("column_no")
    )


def _to_value_struct(column_no: int, column: str, data_type: str) -> Column:
    """Wrap a value in a text/number/time struct so all column types can share one aggregation."""
    text = number = time = F.lit(None)
    if data_type == "string":
        text = F.col(column)
    elif data_type == "timestamp_ntz":
        time = F.col(column)
    else:
        number = F.unix_date(column) if data_type == "date" else F.col(column)
    return F.struct(
        F.lit(column_no).alias("column_no"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
        time.cast("timestamp_ntz").alias("time"),
    )


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five feeds to catch all-null measures or padded labels before a run."""
    return profile_columns(spark, read_market(spark, data_dir).by_feed())
