"""Test the main job's outputs, its Parquet and CSV inputs, and the CLI."""

import csv
import gzip
import json
import shutil
from collections import defaultdict
from pathlib import Path

import pytest

from hcplens.catalog import entry_points
from hcplens.cli import main
from hcplens.jobs.ingest import ingest_sales_csv
from hcplens.plans.email.events import email_txn_rollup
from hcplens.plans.quality.audits import csv_file_audit
from hcplens.plans.roster.canonical import roster_canonical
from hcplens.sources.schemas import EMAIL, FEEDS
from hcplens.sources.tables import read_table
from hcplens.specs import spec_sql
from hcplens.streaming.intake import stream_csv_intake
from tests.support import (
    assert_same_rows,
    day,
    copy_tables_with_overrides,
    rows_of,
    fetch_sql_rows,
    write_tables,
)


def test_roster_and_email_jobs_write_side_outputs(spark, odd_dir, tmp_path):
    roster_canonical(spark, odd_dir, str(tmp_path))
    rejects = rows_of(spark.read.parquet(f"{tmp_path}/rejects"))
    assert_same_rows(
        rejects, fetch_sql_rows(odd_dir, "FROM hcp_roster WHERE hcp_id IS NULL")
    )

    email_txn_rollup(spark, odd_dir, str(tmp_path))
    expected = fetch_sql_rows(
        odd_dir, f"SELECT sum(copies), count(*) FROM ({spec_sql('email_dedup')})"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/row_counts")) == expected


def test_compatible_schema_differences_are_normalised(spark, odd_dir, tmp_path):
    schema_drift_sql = """SELECT 1 AS surplus, campaign_id, activity_status, transaction_id,
                         hcp_id AS HCP_ID, event_date AT TIME ZONE 'UTC' AS event_date
                  FROM email_activity"""
    input_dir = copy_tables_with_overrides(
        odd_dir, tmp_path, email_activity=schema_drift_sql
    )
    email_df = read_table(spark, input_dir, EMAIL)
    assert_same_rows(rows_of(email_df), fetch_sql_rows(odd_dir, "FROM email_activity"))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.label)
def test_scans_return_feed_unchanged(spark, odd_dir, feed):
    scanned_df = entry_points()[f"scan_{feed.label}"](spark, odd_dir)
    assert scanned_df.dtypes == list(feed.columns.items())
    assert_same_rows(rows_of(scanned_df), fetch_sql_rows(odd_dir, f"FROM {feed.name}"))


@pytest.fixture(scope="module")
def csv_dir(odd_dir, tmp_path_factory):
    """Write the edge-case dataset's CSV lines to files, one of them gzip-compressed."""
    output_dir = tmp_path_factory.mktemp("csv")
    files = defaultdict(str)
    lines = fetch_sql_rows(
        odd_dir, "SELECT file_name, line_text FROM csv_lines ORDER BY line_no"
    )
    for name, text in lines:
        files[name] += text + ("\r\n" if name.endswith("1.csv") else "\n")
    (output_dir / "email_0.csv.gz").write_bytes(
        gzip.compress(files.pop("email_0.csv").encode())
    )
    for name, text in files.items():
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def test_csv_files_and_csv_lines_table_produce_same_audit(spark, odd_dir, csv_dir):
    audits = (
        csv_file_audit(spark, path).drop("file_name") for path in (csv_dir, odd_dir)
    )
    assert_same_rows(*map(rows_of, audits))


def test_malformed_records_are_retained_and_flagged(spark, tmp_path):
    # Synthetic, deliberately malformed CSV lines.
    raw_lines = [
        "whatever,the,header,says",
        'a,2024-01-01,"1.5e1",-.5," Mail, \\"Order\\" "',
        'b,2023-02-30,"3,0",,',
        "c,2024-01-01",
        "d,,,,,surplus",
        "   ",
        '"",2024-01-01,1,2,Retail',
    ]
    lines = [
        (line_no, "sales", "s.csv", line_no, text)
        for line_no, text in enumerate(raw_lines, 1)
    ]
    parsed_df = ingest_sales_csv(
        spark, write_tables(tmp_path, csv_lines=lines), f"{tmp_path}/out"
    )
    assert sorted(rows_of(parsed_df)) == [
        (2, "a", day("2024-01-01"), 15.0, -0.5, ' Mail, "Order" ', False),
        (3, "b", None, None, None, None, True),
        (4, "c", day("2024-01-01"), None, None, None, True),
        (5, "d", None, None, None, None, True),
    ]
    assert (
        rows_of(spark.read.parquet(f"{tmp_path}/out/rejects/weekly_sales"))
        == lines[-1:]
    )


# Sample exports with CRM-style file and column names, each with two synthetic records.
CRM_EXPORTS = {
    "hcp_demographics.csv": """HCP_ID,Name,City,State,Specialty,Employment_Type,Status,Join_Date
a,Ann Lee,Ulm,N,GP,Permanent,Active,2020-01-01
,Bo Ray,Ulm,N,GP,Permanent,Active,2020-01-01
""",
    "sales_weekly.csv": """HCP_ID,Week_Start,Our_Brand_Sales,Competitor_Brand_Sales,Channel
a,2024-01-01,1.004,2,Retail
a,2024-01-08,n/a,2,Retail
""",
    "email_activity.csv": """HCP_ID,transaction_id,event_date,activity_status,campaign_id
a,T,2024-01-01 09:00:00,Opened,C
a,T,2024-01-01 09:00:00,Opened,C
""",
    "calls.csv": """HCP_ID,Date,Record_Type,Planned_Calls,Actual_Calls,Call_Purpose,Quarter
a,2024-01-01,Planned,5,,Briefing,2024-Q1
a,2024-01-02,Actual,,4,Briefing,2024-Q1
""",
    "kol_events.csv": """HCP_ID,Event_ID,Event_Type,Event_Date,Title,Venue
a,E1,Workshop,2023-05-05,Talk,Hall
a,E2,Workshop,2023-06-06,Talk,Hall
""",
}


@pytest.fixture
def exports_dir(tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in CRM_EXPORTS.items():
        (tmp_path / "in" / name).write_text(content)
    return f"{tmp_path}/in"


def test_lines_with_100_000_fields_are_flagged_without_failing(
    spark, exports_dir, tmp_path
):
    # Synthetic, deliberately malformed CSV lines.
    commas = "," * 100_000
    lines = [
        f'surplus,2024-01-01,1,2,"Mail, \\"Order\\""{commas}',
        f'quoted,2024-01-01,1,2,"{commas}"',
        f'broken,"a,"x{commas}",',
        commas,
    ]
    Path(exports_dir, "sales_weekly.csv").write_text("\n".join(["header", *lines]))
    parsed_df = ingest_sales_csv(spark, exports_dir).select(
        "hcp_id", "channel", "malformed"
    )
    assert sorted(rows_of(parsed_df)) == [
        ("broken", None, True),
        ("quoted", commas, False),
        ("surplus", 'Mail, "Order"', True),
    ]
    audit = csv_file_audit(spark, exports_dir).filter("feed = 'sales'").first()
    assert (audit.records, audit.ragged_records, audit.missing_id_records) == (4, 3, 1)
    totals_df = stream_csv_intake(spark, exports_dir, f"{tmp_path}/out").filter(
        "feed = 'sales'"
    )
    assert rows_of(totals_df) == [("sales", 3, 2, 1, day("2024-01-01"))]


def test_array_columns_are_exported_to_csv_as_json(spark, odd_dir, tmp_path):
    main(
        ["run", "email_sequence_anomaly", odd_dir, "--csv", f"{tmp_path}/mails"], spark
    )
    exported = spark.read.csv(f"{tmp_path}/mails", header=True).collect()
    assert exported and all("Opened" in json.loads(row.statuses) for row in exported)
