"""Jobs that compute one family of indicators over every symbol's full history.

Keyword options are settings of :class:`barloom.spec.FeatureSpec`, such as ``average_periods`` or ``price``.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import rolling
from barloom.operators.features import with_features
from barloom.sources.inputs import read_bars
from barloom.spec import BAR_KEY, MODEL_FEATURES, FeatureSpec


def _compute_indicators(
    spark: SparkSession, data_dir: str, *indicators: str, **settings
) -> DataFrame:
    spec = FeatureSpec.only(*indicators, **settings)
    return with_features(read_bars(spark, data_dir), spec).select(*BAR_KEY, *spec.names)


def lag_features(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute prices lagged by 1 to 10, 20 and 50 bars, to give non-sequential models price history."""
    return _compute_indicators(
        spark, data_dir, **{"lags": MODEL_FEATURES.lags, **settings}
    )


def moving_averages(
    spark: SparkSession, data_dir: str, *, kind: str = "sma", **settings
) -> DataFrame:
    """Compute moving averages of the given ``kind``: sma, wma, trima, ema, dema, tema, t3 or kama."""
    return _compute_indicators(spark, data_dir, "ma", ma_kind=kind, **settings)


def simple_moving_averages(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute simple moving averages (SMA) of the price."""
    return _compute_indicators(spark, data_dir, "sma", **settings)


def weighted_moving_averages(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute weighted moving averages (WMA), with weights decreasing linearly from the latest bar."""
    return _compute_indicators(spark, data_dir, "wma", **settings)


def triangular_moving_averages(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute triangular moving averages (TRIMA), with weights peaking in the middle of the period."""
    return _compute_indicators(spark, data_dir, "trima", **settings)


def bollinger_bands(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute Bollinger Bands: the moving average plus and minus two population standard deviations."""
    return _compute_indicators(spark, data_dir, "bb", **settings)


def exponential_moving_averages(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute exponential moving averages (EMA), seeded with the mean of the first period."""
    return _compute_indicators(spark, data_dir, "ema", **settings)


def double_exponential_averages(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute double exponential moving averages (DEMA), which remove much of the EMA's lag."""
    return _compute_indicators(spark, data_dir, "dema", **settings)


def triple_exponential_averages(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute triple exponential moving averages (TEMA), which track reversals with very little lag."""
    return _compute_indicators(spark, data_dir, "tema", **settings)


def t3_averages(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute Tillson's T3 moving averages; at volume factor 0, this equals an EMA applied three times."""
    return _compute_indicators(spark, data_dir, "t3", **settings)


def adaptive_moving_averages(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute Kaufman's adaptive moving averages (KAMA), which respond faster to trends and slower to noise."""
    return _compute_indicators(spark, data_dir, "kama", **settings)


def hilbert_trendline(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute Ehlers' Hilbert transform trendline, which averages the price over the dominant cycle period."""
    return _compute_indicators(spark, data_dir, "ht_trendline", **settings)


def aroon_oscillator(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute the Aroon oscillator (-100 to 100), which measures how much more recent the period's high is than its low."""
    return _compute_indicators(spark, data_dir, "aroon", **settings)


def directional_index(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute Wilder's directional movement index (DX), which measures trend strength from 0 to 100."""
    return _compute_indicators(spark, data_dir, "dx", **settings)


def balance_of_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance of power (BOP): the open-to-close change as a fraction of the day's high-low range.

    ``bop`` is the model feature; it mixes the adjusted close with unadjusted prices, so it may fall outside
    [-1, 1]. ``bop_raw`` uses the unadjusted close.
    """
    return read_bars(spark, data_dir).selectExpr(
        *BAR_KEY,
        f"{rolling.balance_of_power_expr('adj_close')} AS bop",
        f"{rolling.balance_of_power_expr('close_price')} AS bop_raw",
    )
