"""Jobs that load, merge, clean, export and audit daily bars."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import bars
from barloom.session import cached, resolve_output_dir, repartition_if_needed
from barloom.sources import downloads
from barloom.sources.inputs import read_bars, read_table
from barloom.sources.tables import KeyedTable, Table, overwrite_table
from barloom.spec import BAR_KEY, BAR_NUMBERS


def _read_download_lines(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    if folder is not None:
        return downloads.parse_downloads(downloads.read_download_folder(spark, folder))
    return downloads.parse_downloads(
        repartition_if_needed(read_table(spark, data_dir, "bar_files"), "file_id")
    )


def load_bar_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse downloaded files into bars, keeping the latest line for each symbol and date.

    Reads from ``folder`` if given, otherwise from the ``bar_files`` table. Writes the ``bars`` table and a
    ``quarantine`` table of rejected files and invalid lines, each with its rejection reason.
    """
    output = resolve_output_dir(spark, output, "load_bar_files")
    with cached(_read_download_lines(spark, data_dir, folder)) as lines:
        Table(spark, f"{output}/quarantine").replace(downloads.rejects(lines))
        loaded = overwrite_table(
            downloads.winning_lines(downloads.good_lines(lines)), f"{output}/bars"
        )
    return loaded.select(*BAR_KEY, *BAR_NUMBERS, "file_id")


def refresh_bar_store(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert downloaded bars into the bar store; an older file never overwrites a newer stored bar.

    The ``bars`` table is initialised from ``daily_bars`` on first use. A refresh reads only the buckets of the
    incoming symbols and writes only the changed days, as one atomic batch. ``outcome`` records whether this
    refresh inserted, replaced or kept each bar.
    """
    output = resolve_output_dir(spark, output, "refresh_bar_store")
    store = KeyedTable(spark, f"{output}/bars", BAR_KEY, bucket_by="symbol")
    if store.is_new():
        initial_bars = bars.latest_versions(read_table(spark, data_dir, "daily_bars"))
        audit_columns = [
            "fetched_at",
            "'kept' AS outcome",
            "string(NULL) AS refresh_id",
        ]
        store.replace(
            initial_bars.selectExpr(*BAR_KEY, *bars.NUMBERS_WITHOUT_NAN, *audit_columns)
        )
    refresh_id = uuid.uuid4().hex
    incoming = downloads.winning_lines(
        downloads.good_lines(_read_download_lines(spark, data_dir, folder))
    )
    with cached(incoming):
        changes = bars.get_upserts(
            bars.filter_to_batch_date_range(store.read(near=incoming), incoming),
            incoming,
        )
        store.upsert(changes.selectExpr("*", f"'{refresh_id}' AS refresh_id"))
    outcome_expr = f"if(refresh_id = '{refresh_id}', outcome, 'kept') AS outcome"
    return store.read().selectExpr(*BAR_KEY, *BAR_NUMBERS, outcome_expr)


def clean_bars(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate and validate the raw bars, and number the valid ones for downstream analysis.

    Writes the ``bars`` table and a ``quarantine`` table of rejected bars, each with its rejection reason.
    """
    output = resolve_output_dir(spark, output, "clean_bars")
    with cached(
        bars.validate_bars(read_table(spark, data_dir, "daily_bars"))
    ) as validated:
        Table(spark, f"{output}/quarantine").replace(
            validated.filter("reason IS NOT NULL")
        )
        return overwrite_table(
            bars.with_row_number(validated.filter("reason IS NULL")), f"{output}/bars"
        )


def export_bar_files(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the clean bars in the download file format and return the rows read back from those files.

    Files are written under ``files``. A rerun overwrites only the files of the symbols it exports.
    """
    output = resolve_output_dir(spark, output, "export_bar_files")
    folder = downloads.write_bar_files(
        read_bars(spark, data_dir, symbols), f"{output}/files"
    )
    files = downloads.as_downloads(downloads.read_text_files(spark, folder))
    lines = downloads.parse_downloads(files, downloads.FILE_STEM)
    return downloads.good_lines(lines).select(*BAR_KEY, "line_no", *BAR_NUMBERS)


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's raw rows by data quality category, to detect feed problems.

    Each row is a duplicate, a superseded version, a bar with a missing value or an invalid price, or clean.
    For clean bars, inverted high/low ranges and the longest date gap are also reported.
    """
    return bars.build_quality_report(read_table(spark, data_dir, "daily_bars"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols can be backtested and their range of valid start dates.

    A start date needs 732 days of prior history for indicator warm-up, and 20 days after it to complete a trade.
    """
    return bars.compute_coverage(read_bars(spark, data_dir))


def series_head(spark: SparkSession, data_dir: str, *, n_bars: int = 10) -> DataFrame:
    """Return each symbol's first ``n_bars`` clean bars as a preview of the loaded data."""
    return bars.get_earliest_bars(read_bars(spark, data_dir), n_bars)
