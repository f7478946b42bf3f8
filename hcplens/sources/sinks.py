"""Output writers. Results are not coalesced, so each partition is written to its own file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hcplens.sources.schemas import Table


def write_parquet(rows: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with headers to ``path``, preserving whitespace and serialising arrays as JSON."""
    json_cols = {
        name: F.to_json(name)
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    }
    rows.withColumns(json_cols).write.csv(
        path,
        mode,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def get_missing_id_rejects(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with a null ``hcp_id`` as JSON, so all feeds can share one reject table."""
    return df.filter(F.isnull("hcp_id")).select(
        F.lit(table.name).alias("table_name"),
        F.to_json(F.struct(*table.columns)).alias("record"),
    )
