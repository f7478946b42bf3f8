"""Test stored tables and streams under crashes, replays, late data and out-of-order batches."""

import math
import shutil
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hcplens.catalog import entry_points
from hcplens.jobs.activity_store import ActivityStore
from hcplens.jobs.backfill import backfill_history, persona_quarterly_history
from hcplens.jobs.erasure import hcp_erasure
from hcplens.jobs.refresh import (
    PublishedPersonas,
    apply_changes,
    persona_refresh_changes,
)
from hcplens.jobs.roster_changes import RosterStore
from hcplens.jobs.sales_changes import SalesStore, sales_restatement_merge
from hcplens.operators.joins import union_by_name
from hcplens.plans.promotion.activity import (
    ACTIVITY_FEEDS,
    union_activity_feeds,
    feed_activity,
)
from hcplens.plans.roster.canonical import build_canonical_roster
from hcplens.sources.files import HadoopFileSystem
from hcplens.sources.schemas import (
    CALLS,
    CSV_LINES,
    EMAIL,
    FEEDS,
    KOL,
    ROSTER,
    ROSTER_UPDATES,
    SALES,
    SALES_RESTATEMENTS,
)
from hcplens.sources.stored import (
    DAY,
    MONTH,
    AppendTable,
    KeyedTable,
    filter_by_days,
    with_day,
)
from hcplens.sources.tables import read_market, create_small_dataframe
from hcplens.specs import spec_sql
from hcplens.streaming.email import (
    DeliveryAlerts,
    stream_email_dedup,
    stream_undelivered_alerts,
)
from hcplens.streaming.intake import CsvIngestor, stream_csv_intake
from hcplens.streaming.personas import IncrementalPersonaScorer, stream_personas
from tests.odd_market import generate_edge_case_tables
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    parse_timestamp,
    day,
    create_table_df,
    rows_of,
    fetch_sql_rows,
    write_parquet_file,
    write_tables,
)

STREAMED_TABLES = {
    "roster_upsert": [ROSTER_UPDATES],
    "sales_restatement_merge": [SALES_RESTATEMENTS],
    "monthly_activity_store": [SALES, EMAIL, CALLS, KOL],
    "stream_csv_intake": [CSV_LINES],
    "stream_email_dedup": [EMAIL],
    "stream_email_txn_state": [EMAIL],
    "stream_undelivered_alerts": [EMAIL],
    "stream_call_attainment": [CALLS],
    "stream_segment_sales": [SALES],
    "stream_personas": [SALES, EMAIL, CALLS, KOL],
}


def write_landing_file(data_dir, table, name, rows):
    """Write rows to a Parquet file in the table's landing directory."""
    write_parquet_file(f"{data_dir}/{table.name}.parquet/{name}.parquet", table, rows)


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_job_recovers_from_crashes_before_and_after_commit(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    data_dir = f"{tmp_path}/in"
    write_parquet_file(f"{data_dir}/{ROSTER.name}.parquet", ROSTER, tables[ROSTER.name])
    if SALES not in STREAMED_TABLES[name]:
        write_landing_file(data_dir, SALES, "all", tables[SALES.name])

    def write_batch_and_run(batch_id):
        for table in STREAMED_TABLES[name]:
            write_landing_file(
                data_dir, table, batch_id, tables[table.name][batch_id::4]
            )
        return entry_points()[name](spark, data_dir, f"{tmp_path}/out")

    assert_matches_spec(write_batch_and_run(0), name, data_dir)

    original_touch = HadoopFileSystem.touch
    for batch_id, write_marker in [(1, False), (2, True)]:

        def crash_at_marker(fs, path, batch_id=batch_id, write_marker=write_marker):
            should_crash = f"-batch-{batch_id}." in path
            if write_marker or not should_crash:
                original_touch(fs, path)
            if should_crash:
                raise OSError("stopped for the test")

        with monkeypatch.context() as patch:
            patch.setattr(HadoopFileSystem, "touch", crash_at_marker)
            with pytest.raises(StreamingQueryException, match="stopped"):
                write_batch_and_run(batch_id)

    assert_matches_spec(write_batch_and_run(3), name, data_dir)
    mtimes_before = get_parquet_mtimes(f"{tmp_path}/out")
    entry_points()[name](spark, data_dir, f"{tmp_path}/out")
    assert get_parquet_mtimes(f"{tmp_path}/out") == mtimes_before


def run_with_crash_after_each_commit(monkeypatch, step):
    """Retry ``step`` until it completes, injecting a crash after each table commit."""
    original_touch = HadoopFileSystem.touch

    def touch_and_crash(fs, path):
        original_touch(fs, path)
        if "/_commits/" in path:
            raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(HadoopFileSystem, "touch", touch_and_crash)
        while True:
            with suppress(InterruptedError):
                return step()


def test_alerts_recover_from_crashes_between_table_commits(
    spark, odd_dir, tmp_path, monkeypatch
):
    events = generate_edge_case_tables(seed=1)[EMAIL.name]
    alerts = DeliveryAlerts(spark, str(tmp_path))
    alerts.update("first", create_table_df(spark, EMAIL, events[::2]))
    second_batch_df = create_table_df(spark, EMAIL, events[1::2])
    run_with_crash_after_each_commit(
        monkeypatch, lambda: alerts.update("second", second_batch_df)
    )
    assert_matches_spec(alerts.read(), "stream_undelivered_alerts", odd_dir)


def test_totals_apply_batch_exactly_once_when_as_of_date_is_unchanged(
    spark, odd_dir, tmp_path, monkeypatch
):
    market = read_market(spark, odd_dir)
    activity_df = union_by_name(
        feed_activity(market.by_feed()[feed], feed) for feed in ACTIVITY_FEEDS
    )
    scorer = IncrementalPersonaScorer(
        spark, str(tmp_path), build_canonical_roster(market.roster)
    )
    scorer.add("recent", activity_df.filter("day >= '2023-06-01'"))
    # Updating the totals must not reread previously stored daily activity.
    for file in get_parquet_mtimes(tmp_path / "daily_activity"):
        file.unlink()
    late_df = activity_df.filter("day < '2023-06-01'")
    run_with_crash_after_each_commit(monkeypatch, lambda: scorer.add("late", late_df))
    assert_matches_spec(scorer.read(), "stream_personas", odd_dir)


def test_advancing_one_week_reads_only_partitions_with_expiring_rows(
    spark, odd_dir, tmp_path
):
    market = read_market(spark, odd_dir)
    activity_df = union_by_name(
        feed_activity(market.by_feed()[feed], feed) for feed in ACTIVITY_FEEDS
    )
    scorer = IncrementalPersonaScorer(
        spark, str(tmp_path), build_canonical_roster(market.roster)
    )
    scorer.add("history", activity_df.filter("day <= '2024-02-22'"))
    for file in get_parquet_mtimes(tmp_path / "daily_activity"):
        if file.parent.name not in ("month_start=2022-02-01", "month_start=2023-02-01"):
            file.write_text("deliberately corrupted for the test")
    scorer.add("last-week", activity_df.filter("day > '2024-02-22'"))
    assert_matches_spec(scorer.read(), "stream_personas", odd_dir)


def test_extreme_amounts_expire_from_rolling_windows_without_precision_loss(
    spark, tmp_path
):
    hcps_df = build_canonical_roster(
        create_table_df(spark, ROSTER, [("a", *[None] * 7)])
    )
    scorer = IncrementalPersonaScorer(spark, str(tmp_path), hcps_df)

    def add_sales_and_get_total(*sales):
        sales_df = create_table_df(
            spark,
            SALES,
            [("a", day(week), amount, None, None) for week, amount in sales],
        )
        scorer.add(sales[0][0], feed_activity(sales_df, SALES))
        return scorer.read().first().total_our_sales_24m

    initial_sales = [
        ("2022-01-03", math.inf),
        ("2022-02-07", 9e12 + 0.1),
        ("2023-01-02", 0.25),
    ]
    assert add_sales_and_get_total(*initial_sales) == math.inf
    assert add_sales_and_get_total(("2024-01-08", 0.0)) == 9e12 + 0.35
    assert add_sales_and_get_total(("2024-02-12", 0.0)) == 0.25


def test_day_filter_avoids_full_month_partition_scan(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), f"id bigint, {DAY} date, {MONTH} date")
    january_df = spark.range(620_000).selectExpr(
        "id", "date_add('2024-01-01', int(id % 31)) AS time"
    )
    table.append("january", with_day(january_df, "time"))
    query = filter_by_days(table.read(), {day("2024-01-20")})._jdf.queryExecution()
    assert query.toRdd().count() == 20_000
    scan = query.executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000


def test_append_table_compacts_100_batches_and_lists_files_once(
    spark, tmp_path, monkeypatch
):
    find_calls = []
    original_find = HadoopFileSystem.find
    monkeypatch.setattr(
        HadoopFileSystem,
        "find",
        lambda *args: find_calls.append(args) or original_find(*args),
    )
    table, reader = (AppendTable(spark, str(tmp_path), "id bigint") for _ in range(2))
    assert reader.read().isEmpty()
    for i in range(100):
        assert table.append(f"d{i}", spark.range(i, i + 1, numPartitions=1))
        assert len(table.current_folders()) <= 14
    assert not table.append("d5", spark.range(1)) and len(find_calls) == 2
    assert sorted(rows_of(reader.read())) == [(i,) for i in range(100)]
    assert sorted(rows_of(reader.read_deliveries("d5", "d63", "d99"))) == [
        (5,),
        (63,),
        (99,),
    ]


def test_restatements_rewrite_partitions_only_on_compaction(spark, odd_dir, tmp_path):
    for compact, expected_commits in [(False, 1), (True, 2)]:
        merged_df = sales_restatement_merge(spark, odd_dir, str(tmp_path), compact)
        assert_matches_spec(merged_df, "sales_restatement_merge", odd_dir)
        assert len(list(tmp_path.glob("sales/commit=*"))) == expected_commits


def test_erasure_recovers_from_crashes_and_purges_hcp_from_all_files(
    spark, tmp_path, monkeypatch
):
    def run_erasure(*updates):
        rows = [
            (n, parse_timestamp("2025-07-01"), *update, *[None] * 7)
            for n, update in enumerate(updates)
        ]
        data_dir = write_tables(
            f"{tmp_path}/in", weekly_sales=sales, roster_updates=rows
        )
        audit_df = hcp_erasure(spark, data_dir, f"{tmp_path}/out")
        return rows_of(
            audit_df.filter("table_name = 'weekly_sales'").drop("table_name")
        )

    def read_stored_ids():
        files = [
            str(file) for file in get_parquet_mtimes(tmp_path / "out") if file.is_file()
        ]
        return {
            row.hcp_id
            for row in spark.read.schema("hcp_id string").parquet(*files).collect()
        }

    sales = [(hcp_id, *[None] * 4) for hcp_id in ("A1", "A1", " a1", "B2", "C3", None)]
    updates = [(True, "A1"), (True, "B2"), (False, "B2")]
    original_touch = HadoopFileSystem.touch
    assert run_erasure() == [(6, 0, 0, 6, 4)]
    for crash_dir in ("staging", "tables"):

        def crash_at_marker(fs, path, directory=crash_dir):
            if f"/{directory}/" in path:
                raise InterruptedError
            original_touch(fs, path)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopFileSystem, "touch", crash_at_marker)
            run_erasure(*updates)
    assert run_erasure(*updates) == [(6, 3, 1, 3, 2)]
    assert run_erasure(*updates, (True, "c3 ")) == [(3, 1, 1, 2, 1)]
    assert read_stored_ids() == {"B2", None}


def test_erasure_does_not_overwrite_tables_it_did_not_create(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables")
    mtimes_before = get_parquet_mtimes(data_dir)
    with pytest.raises(FileExistsError, match="not made by this job"):
        hcp_erasure(spark, data_dir, str(tmp_path))
    assert get_parquet_mtimes(data_dir) == mtimes_before


def test_single_file_source_streams_in_batches_and_fails_if_modified(spark, tmp_path):
    events = generate_edge_case_tables(seed=2)[EMAIL.name]
    stream_email_dedup(
        spark, write_tables(tmp_path, email_activity=events), f"{tmp_path}/out"
    )
    table = AppendTable(spark, f"{tmp_path}/out/events", EMAIL.ddl)
    assert table.deliveries() == ["batch-0", "batch-1", "batch-2"]
    modified_dir = write_tables(tmp_path, email_activity=events[:9])
    with pytest.raises(RuntimeError, match="has changed"):
        stream_email_dedup(spark, modified_dir, f"{tmp_path}/out")


def test_csv_ingestion_populates_typed_and_reject_tables(spark, odd_dir, tmp_path):
    totals_df = stream_csv_intake(spark, odd_dir, str(tmp_path))
    ingestor = CsvIngestor(spark, str(tmp_path))
    for feed in FEEDS:
        assert_matches_spec(
            ingestor.typed[feed].read(), f"ingest_{feed.label}_csv", odd_dir
        )
    reject_counts_df = ingestor.rejects.read().groupBy("feed").count()
    assert_same_rows(
        rows_of(reject_counts_df), rows_of(totals_df.select("feed", "rejected_records"))
    )


def test_alert_fires_after_deadline_and_is_retracted_by_late_arriving_confirmation(
    spark, tmp_path
):
    def ingest_and_count_alerts(name, *event):
        write_landing_file(tmp_path, EMAIL, name, [(*event, None)])
        return stream_undelivered_alerts(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).count()

    assert (
        ingest_and_count_alerts(
            "sent", "a", "T", parse_timestamp("2024-01-01 12:00:00"), "Sent"
        )
        == 0
    )
    assert (
        ingest_and_count_alerts(
            "deadline", None, None, parse_timestamp("2024-01-02 12:00:00"), None
        )
        == 0
    )
    assert (
        ingest_and_count_alerts(
            "too-late", "a", "T", parse_timestamp("2024-01-02 12:00:01"), "Delivered"
        )
        == 1
    )
    assert (
        ingest_and_count_alerts(
            "just-in-time",
            "a",
            "T",
            parse_timestamp("2024-01-02 12:00:00"),
            "Delivered",
        )
        == 0
    )


def test_pending_send_triggers_alert_when_event_time_advances_by_months(
    spark, tmp_path
):
    alerts = DeliveryAlerts(spark, str(tmp_path))
    alerts.update(
        "sent",
        create_table_df(
            spark,
            EMAIL,
            [("a", "T", parse_timestamp("2024-01-31 23:00"), "Sent", None)],
        ),
    )
    for event_time, expected in [("2024-02-01", 0), ("2024-09-09", 1)]:
        alerts.update(
            event_time,
            create_table_df(
                spark, EMAIL, [(None, None, parse_timestamp(event_time), None, None)]
            ),
        )
        assert alerts.read().count() == expected


def test_min_and_max_sentinel_timestamps_are_treated_as_regular_events(spark, tmp_path):
    events = [
        ("a", "T", parse_timestamp(event_time), "Sent", None)
        for event_time in ("0001-01-01", "9999-12-31")
    ]
    alerts = DeliveryAlerts(spark, str(tmp_path))
    alerts.update("both", create_table_df(spark, EMAIL, events))
    assert rows_of(alerts.read().select("sent_at")) == [
        (parse_timestamp("0001-01-01"),)
    ]


def test_old_activity_expires_from_rolling_windows_for_hcp_without_new_rows(
    spark, tmp_path
):
    write_parquet_file(
        f"{tmp_path}/{ROSTER.name}.parquet",
        ROSTER,
        [("a", *[None] * 6, day("2022-01-01"))],
    )
    for table in (EMAIL, CALLS, KOL):
        write_landing_file(tmp_path, table, "nothing", [])
    write_landing_file(
        tmp_path, SALES, "first", [("a", day("2022-01-03"), 9.0, None, None)]
    )

    def run_stream():
        personas_df = stream_personas(spark, str(tmp_path), f"{tmp_path}/out")
        return rows_of(
            personas_df.select("total_our_sales_24m", "tenure_days", "persona")
        )

    assert run_stream() == [(9.0, 2, "Unknown")]
    write_landing_file(
        tmp_path, KOL, "later", [(None, None, None, day("2024-01-04"), None, None)]
    )
    assert run_stream() == [(0.0, 733, "At Risk")]


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/with space", "k string, v int", ["k"], max_parts=2
    )
    assert rows_of(table.read()) == []
    for i, key in enumerate(["a", None, "a", None, "b"]):
        update_df = create_small_dataframe(spark, [(key, i)], "k string, v int")
        assert table.upsert(f"d{9 - i}", update_df)
        assert len(table.current_folders()) <= 2
    assert not table.upsert(
        "d9", create_small_dataframe(spark, [("a", -1)], "k string, v int")
    )
    assert_same_rows(rows_of(table.read()), [("a", 2), (None, 3), ("b", 4)])
    with pytest.raises(ValueError, match="named by"):
        table.upsert("../elsewhere", table.read())


def test_late_update_does_not_restore_deleted_hcp(spark, tmp_path):
    def create_update_df(update_id, changed_at, is_removed, hcp_id):
        row = (update_id, parse_timestamp(changed_at), is_removed, hcp_id, *[None] * 7)
        return create_table_df(spark, ROSTER_UPDATES, [row])

    store = RosterStore(spark, str(tmp_path))
    store.load(create_table_df(spark, ROSTER, [("a", *[None] * 7), ("b", *[None] * 7)]))
    store.apply("removal", create_update_df(1, "2025-07-09", True, "a"))
    store.apply("late", create_update_df(2, "2025-07-08", False, "a"))
    for _ in range(2):
        store.apply("nameless", create_update_df(3, "2025-07-08", False, None))
    assert rows_of(store.read().select("hcp_id", "last_update_id")) == [("b", None)]
    assert rows_of(store.rejects.read().select("update_id")) == [(3,)]


def test_late_restatement_does_not_undo_delete_or_rewrite_other_partitions(
    spark, tmp_path
):
    january_sale = ("a", day("2024-01-01"), 1.0, 1.0, None)
    february_sale = ("a", day("2024-02-05"), 2.0, 2.0, None)
    store = SalesStore(spark, str(tmp_path))
    store.load(
        create_table_df(spark, SALES, [january_sale, january_sale, february_sale])
    )
    tombstones = [(1, parse_timestamp("2025-07-09"), True, *january_sale)]
    store.apply("withdrawal", create_table_df(spark, SALES_RESTATEMENTS, tombstones))
    assert rows_of(store.read()) == [(*february_sale, None)]
    store.compact()
    late_rows = [
        (2, parse_timestamp("2025-07-08"), None, *january_sale),
        (3, parse_timestamp("2025-07-08"), None, "a", *[None] * 4),
    ]
    store.apply("late", create_table_df(spark, SALES_RESTATEMENTS, late_rows))
    assert rows_of(store.read()) == [(*february_sale, None)]
    store.compact()
    assert rows_of(store.read()) == [(*february_sale, None)]
    assert rows_of(store.rejects.read().select("restatement_id")) == [(3,)]
    assert len(list(tmp_path.glob("sales/*/month_start=2024-01-01"))) == 3
    assert len(list(tmp_path.glob("sales/*/month_start=2024-02-01"))) == 1


def test_late_activity_rewrites_only_its_partition_and_replay_is_idempotent(
    spark, tmp_path
):
    def create_sales_activity(*weeks):
        return union_activity_feeds(
            create_table_df(
                spark, SALES, [("a", day(week), 1.0, None, None) for week in weeks]
            )
        )

    store = ActivityStore(spark, str(tmp_path))
    store.add("first", create_sales_activity("2024-01-01", "2024-02-05"))
    for _ in range(2):
        store.add("late", create_sales_activity("2024-01-29"))
    totals = sorted(rows_of(store.read().select("month_start", "our_sales")))
    assert totals == [(day("2024-01-01"), 2.0), (day("2024-02-01"), 1.0)]
    assert len(list(tmp_path.glob("*/*/month_start=2024-02-01"))) == 1


def test_backfill_resumes_and_recomputes_individual_snapshots(spark, odd_dir, tmp_path):
    market = read_market(spark, odd_dir)
    path = tmp_path / "history"
    snapshots = backfill_history(market, str(path))
    missing_date, incomplete_date, redo_date = snapshots[1:4]
    mtimes_before = get_parquet_mtimes(path)
    assert backfill_history(market, str(path)) == []

    shutil.rmtree(path / f"as_of_date={missing_date}")
    (path / f"as_of_date={incomplete_date}/_COMPLETE").unlink()
    history_df = persona_quarterly_history(
        spark, odd_dir, str(tmp_path), redo=[redo_date]
    )
    assert_matches_spec(history_df, "persona_quarterly_history", odd_dir)
    changed_partitions = {
        file.parent.name
        for file, _ in get_parquet_mtimes(path).items() ^ mtimes_before.items()
    }
    assert changed_partitions == {
        f"as_of_date={snapshot}"
        for snapshot in (missing_date, incomplete_date, redo_date)
    }
    with pytest.raises(ValueError, match="quarter ends"):
        backfill_history(market, str(path), redo=[day("2023-02-28")])


def test_refresh_updates_published_table_exactly_once(spark, odd_dir, tmp_path):
    changes_df = persona_refresh_changes(spark, odd_dir, str(tmp_path))
    baseline_rows = fetch_sql_rows(odd_dir, spec_sql("persona_scorecard"))
    expected = {row[0]: (row[2], row[-1]) for row in baseline_rows}
    expected |= {
        row.hcp_id: (row.new_sales_score, row.new_persona)
        for row in changes_df.collect()
    }
    expected = [(hcp_id, *values) for hcp_id, values in expected.items() if values[1]]

    published_table = PublishedPersonas(spark, str(tmp_path)).table
    assert_same_rows(rows_of(published_table.read()), expected)
    assert_same_rows(
        rows_of(apply_changes(published_table.read(), changes_df)), expected
    )
    replayed_df = persona_refresh_changes(spark, odd_dir, str(tmp_path))
    assert_matches_spec(replayed_df, "persona_refresh_changes", odd_dir)
    assert persona_refresh_changes(
        spark, odd_dir, str(tmp_path), refresh="next"
    ).isEmpty()
    assert_same_rows(rows_of(published_table.read()), expected)


def test_deleting_latest_week_moves_as_of_date_back(spark, tmp_path):
    sales = [("a", day(week), 5.0, None, None) for week in ("2024-01-01", "2024-12-30")]
    data_dir = write_tables(
        tmp_path,
        hcp_roster=[("a", *[None] * 6, day("2023-12-01"))],
        weekly_sales=sales,
        sales_restatements=[(1, parse_timestamp("2025-01-09"), True, *sales[1])],
    )
    changes_df = persona_refresh_changes(spark, data_dir).select(
        "old_persona", "new_persona"
    )
    assert rows_of(changes_df) == [("At Risk", "Unknown")]
