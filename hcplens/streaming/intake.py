"""Streaming ingestion of raw CSV lines into the five typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hcplens.functions.columns import total
from hcplens.operators.joins import union_by_name
from hcplens.sources.csv_feeds import (
    CSV_FILES,
    accepted_records,
    feed_of_file,
    has_lines_table,
    may_lack_id,
    number_lines,
    parse_records,
    rejected_records,
    with_origin,
)
from hcplens.sources.schemas import CSV_LINES, FEEDS, Feed
from hcplens.sources.stored import AppendTable
from hcplens.sources.tables import Market
from hcplens.streaming.deliveries import (
    create_batched_reader,
    process_available_batches,
    read_deliveries,
)
from hcplens.workspace import new_run_dir, run_concurrently

TOTALS_SCHEMA = (
    "feed string, accepted_records bigint, malformed_records bigint, rejected_records bigint,"
    " latest_date date"
)


class CsvIngestor:
    """Loads CSV lines into a typed table per feed, recording rejects and batch control totals."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.typed = {
            feed: AppendTable(
                spark,
                f"{output_dir}/{feed.name}",
                f"line_id bigint, {feed.ddl}, malformed boolean",
            )
            for feed in FEEDS
        }
        self.rejects = AppendTable(spark, f"{output_dir}/rejects", CSV_LINES.ddl)
        self._totals = AppendTable(spark, f"{output_dir}/control_totals", TOTALS_SCHEMA)

    def take(self, batch_name: str, lines: DataFrame) -> None:
        """Ingest a batch of lines, computing control totals from the rows actually written."""
        count_dfs = run_concurrently(
            lines.sparkSession,
            partial(self._reject, batch_name, lines),
            *(partial(self._accept, batch_name, lines, feed) for feed in FEEDS),
        )
        self._totals.append(batch_name, _sum_totals(union_by_name(count_dfs)))

    def take_files(self, batch_name: str, text_df: DataFrame) -> None:
        """Ingest whole files via `take`.

        ``line_id`` is a hash of the file name and line number, so it is stable across replays.
        """
        lines = number_lines(text_df.withColumn("feed", feed_of_file()))
        self.take(
            batch_name, lines.withColumn("line_id", F.xxhash64("file_name", "line_no"))
        )

    def market(self) -> Market:
        """Return the five feeds as ingested so far, ready for scoring."""
        return Market(
            *(table.read().select(*feed.columns) for feed, table in self.typed.items())
        )

    def control_totals(self) -> DataFrame:
        """Return each feed's cumulative control totals across all batches."""
        return _sum_totals(self._totals.read())

    def _accept(self, batch_name: str, lines: DataFrame, feed: Feed) -> DataFrame:
        table = self.typed[feed]
        table.append(batch_name, accepted_records(parse_records(lines, feed), feed))
        return table.read_deliveries(batch_name).select(
            F.lit(feed.label).alias("feed"),
            F.lit(1).alias("accepted_records"),
            F.col("malformed").cast("int").alias("malformed_records"),
            F.to_date(feed.date_column).alias("latest_date"),
        )

    def _reject(self, batch_name: str, lines: DataFrame) -> DataFrame:
        candidates = lines.filter(may_lack_id())
        rejected = union_by_name(
            rejected_records(parse_records(candidates, feed)) for feed in FEEDS
        )
        self.rejects.append(batch_name, rejected)
        stored_rejects = self.rejects.read_deliveries(batch_name)
        return stored_rejects.select("feed", F.lit(1).alias("rejected_records"))


def _sum_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feed").agg(
        total("accepted_records").alias("accepted_records"),
        total("malformed_records").alias("malformed_records"),
        total("rejected_records").alias("rejected_records"),
        F.max("latest_date").alias("latest_date"),
    )


def stream_csv_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV lines into the typed tables and return cumulative control totals per feed.

    Lines are read from the ``csv_lines`` table in ``data_dir`` if it exists. Otherwise they are
    read from CSV files directly under ``data_dir``, with the feed inferred from the file name.
    """
    output_dir = output_dir or new_run_dir(spark, "stream_csv_intake")
    ingestor = CsvIngestor(spark, output_dir)
    if has_lines_table(spark, data_dir):
        process_available_batches(
            read_deliveries(spark, data_dir, CSV_LINES, output_dir),
            output_dir,
            ingestor.take,
        )
    else:
        text_df = create_batched_reader(spark, data_dir).text(
            data_dir, pathGlobFilter=CSV_FILES
        )
        process_available_batches(with_origin(text_df), output_dir, ingestor.take_files)
    return ingestor.control_totals()
