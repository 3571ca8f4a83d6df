"""Streaming jobs that maintain the current daily bars and the latest indicator values."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.series import SYMBOL_KEYS
from barloom.operators.bars import NUMBERS_WITHOUT_NAN, IS_VALID, latest_versions
from barloom.session import cached, resolve_output_dir
from barloom.sources.inputs import SCHEMAS
from barloom.sources.tables import KeyedTable
from barloom.spec import BAR_KEY, BAR_NUMBERS, FeatureSpec
from barloom.streaming.carried import CarriedFeatures, substance
from barloom.streaming.runner import process_stream, revise, stored_matches

_COUNTED_BARS_SCHEMA = f"{SCHEMAS['daily_bars']}, n_versions bigint"
_REVISED_BARS_SCHEMA = f"{SCHEMAS['daily_bars']}, revised boolean"
_VERSION_KEY = [*BAR_KEY, "fetched_at"]
_VERSIONS_SCHEMA = "symbol string, trade_date date, fetched_at timestamp"

_MONITORED_FEATURES = FeatureSpec.only(
    *("sma", "bb", "ema", "tema", "kama", "dx"),
    raw_columns=("adj_close",),
    average_periods=(50,),
    band_periods=(10,),
    trend_periods=(14,),
)
_MONITORED_FEATURE_NAMES = [
    feature.name
    for feature in _MONITORED_FEATURES.features
    if feature.kind != "bb_middle"
]


def stream_bar_upserts(
    spark: SparkSession, data_dir: str, *, output: str | None = None, **trigger
) -> DataFrame:
    """Upsert the feed into the ``bars`` table, keeping each bar's latest version regardless of arrival order.

    The ``versions`` table tracks which versions have already been counted, so duplicates are ignored.
    """
    output = resolve_output_dir(spark, output, "stream_bar_upserts")
    bars_table = KeyedTable(
        spark, f"{output}/bars", BAR_KEY, _COUNTED_BARS_SCHEMA, bucket_by="symbol"
    )
    versions_table = KeyedTable(
        spark, f"{output}/versions", _VERSION_KEY, _VERSIONS_SCHEMA, bucket_by="symbol"
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        deduplicated_df = batch_df.selectExpr(
            *_VERSION_KEY, *NUMBERS_WITHOUT_NAN
        ).dropDuplicates(_VERSION_KEY)
        with cached(deduplicated_df) as incoming_bars:
            counted_bars = incoming_bars.selectExpr("*", "1L AS n_versions")
            if (
                seen_versions := stored_matches(versions_table, incoming_bars)
            ) is not None:
                counted_bars = counted_bars.join(seen_versions, _VERSION_KEY, "anti")
            if (existing_bars := stored_matches(bars_table, incoming_bars)) is not None:
                counted_bars = counted_bars.unionByName(existing_bars)
            # Write bars first: after a failure between the two writes, a replay must still see these versions as new.
            bars_table.upsert(
                latest_versions(counted_bars, "sum(n_versions) AS n_versions"),
                batch_name,
            )
            versions_table.append(incoming_bars.select(*_VERSION_KEY), batch_name)

    process_stream(spark, data_dir, "daily_bars", output, upsert_batch, **trigger)
    return bars_table.read().selectExpr(
        *BAR_KEY, *BAR_NUMBERS, f"{IS_VALID} AS usable", "n_versions"
    )


def stream_latest_indicators(
    spark: SparkSession, data_dir: str, *, output: str | None = None, **trigger
) -> DataFrame:
    """Publish the indicators for each symbol's most recent bar to the ``latest`` table for live monitoring.

    New bars are processed incrementally from saved indicator state and a short lookback window. A late or restated
    bar changes every subsequent recursive value, so the ``bars`` table retains the full history.
    """
    output = resolve_output_dir(spark, output, "stream_latest_indicators")
    bars_table = KeyedTable(
        spark, f"{output}/bars", BAR_KEY, _REVISED_BARS_SCHEMA, bucket_by="symbol"
    )
    features_ddl = ", ".join(f"{name} double" for name in _MONITORED_FEATURE_NAMES)
    latest_table = KeyedTable(
        spark,
        f"{output}/latest",
        SYMBOL_KEYS,
        f"symbol string, n_bars bigint, trade_date date, {features_ddl}",
    )
    feature_state = CarriedFeatures(
        bars_table, output, _MONITORED_FEATURES, "is_newest", counts=IS_VALID
    )

    def publish_indicators(batch_df: DataFrame, batch_name: str) -> None:
        revised_bars = revise(
            bars_table, batch_df, latest_versions, substance(IS_VALID), batch_name
        )
        with feature_state.onwards(revised_bars, batch_name) as features_df:
            latest_df = features_df.selectExpr(
                "symbol",
                "bar_no + 1L AS n_bars",
                "trade_date",
                *_MONITORED_FEATURE_NAMES,
            )
            # A symbol with no valid bars left gets a row of nulls, which acts as a tombstone.
            latest_table.upsert(
                revised_bars.select("symbol")
                .distinct()
                .join(latest_df, "symbol", "left"),
                batch_name,
            )

    process_stream(spark, data_dir, "daily_bars", output, publish_indicators, **trigger)
    return latest_table.read().filter("n_bars IS NOT NULL")
