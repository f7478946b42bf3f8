"""Test helpers for building input tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hcplens.operators import joins
from hcplens.sources.schemas import TABLES
from hcplens.sources.tables import create_small_dataframe
from hcplens.specs import spec_sql

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "double": pa.float64(),
    "float": pa.float32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
}

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def write_parquet_file(path, table, rows):
    """Write rows, given as tuples in the table's column order, to one Parquet file."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir, **rows_by_table):
    """Write every input table to ``output_dir``; unspecified tables are written empty."""
    for table in TABLES:
        write_parquet_file(
            f"{output_dir}/{table.name}.parquet",
            table,
            rows_by_table.pop(table.name, []),
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(output_dir)


def create_table_df(spark, table, rows):
    """Create a DataFrame from ``rows`` using the input table's schema."""
    return create_small_dataframe(spark, rows, table.ddl)


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def rows_of(result):
    """Collect a DataFrame's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def get_executed_plan(result):
    """Execute a DataFrame and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def lower_hot_key_thresholds(monkeypatch):
    """Lower thresholds so hot keys exceed ``MAX_HOT_KEYS``, covering both tracked and untracked ones."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(joins, "COUNTED_SHARE", 1.0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)


def copy_tables_with_overrides(data_dir, output_dir, **sql_by_table):
    """Copy tables from ``data_dir`` to ``output_dir``, replacing the given ones with queries on the source."""
    connection = connect_duckdb(data_dir)
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        sql = sql_by_table.get(table.name, f"SELECT * FROM {table.name}")
        connection.execute(f"COPY ({sql}) TO '{output_dir}/{table.name}.parquet'")
    return str(output_dir)


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_spec(result, spec_name, data_dir):
    """Assert that ``result`` has the same columns, types and rows as the named SQL spec."""
    expected = connect_duckdb(data_dir).sql(spec_sql(spec_name))
    assert result.columns == expected.columns
    actual_types = [
        DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in result.dtypes
    ]
    assert actual_types == [str(dtype) for dtype in expected.types]
    assert_same_rows(rows_of(result), expected.fetchall())


def _sort_key(row):
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
