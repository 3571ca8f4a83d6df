"""Skew-resistant grouping, deduplication and joins."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from barloom.session import get_input_bytes, get_task_count

NUM_SALT_BUCKETS = 16
GROUP_KEY_COLUMN = "_group"

# Series vary widely in length, so use several tasks per core to balance the load.
TASKS_PER_CORE = 5

# About 200,000 bars of Parquet, few enough for a task to sort their feature rows several times in memory.
_INPUT_BYTES_PER_TASK = 4 << 20
_N_TASKS_METADATA_KEY = "barloom.n_tasks"


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` with SQL expression strings, analogous to ``selectExpr``."""
    return rows.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def with_group_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``GROUP_KEY_COLUMN``, a null-safe grouping and join key that encodes zero or more columns as a string."""
    json_options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSX",
    }
    return rows.withColumn(
        GROUP_KEY_COLUMN,
        F.to_json(F.struct(*keys), json_options) if keys else F.lit(""),
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits one row per key.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        rows.selectExpr("*", f"{row_number} AS _place")
        .where("_place = 1")
        .drop("_place")
    )


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a side that grows with the data is never broadcast due to a small compressed size."""
    return rows.hint("merge")


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "semi", max_broadcast: int = 500_000
) -> DataFrame:
    """Filter ``rows`` with a ``semi`` or ``anti`` join on ``keys``. Intended for small changes to a large table.

    The keys are counted first. Up to ``max_broadcast`` keys are broadcast to avoid shuffling the table. For larger
    key sets with a ``trade_date``, each series' date range is broadcast and only the rows in range are shuffled.
    """

    def join_on_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, keys.columns, how).select(*rows.columns)

    if keys.count() <= max_broadcast:
        return join_on_keys(rows, F.broadcast(keys))
    series_keys = [name for name in keys.columns if name != "trade_date"]
    if 0 < len(series_keys) < len(keys.columns):
        date_ranges = aggregate(
            keys, series_keys, "min(trade_date) AS _first", "max(trade_date) AS _last"
        )
        if date_ranges.count() <= max_broadcast:
            broadcast_ranges = F.broadcast(
                date_ranges.toDF(
                    *(f"_own_{name}" for name in series_keys), "_first", "_last"
                )
            )
            same_series = " AND ".join(f"{name} = _own_{name}" for name in series_keys)
            in_range = F.expr(f"{same_series} AND trade_date BETWEEN _first AND _last")
            filtered = join_on_keys(
                rows.join(broadcast_ranges, in_range, "semi"), hint_shuffle_join(keys)
            )
            return (
                filtered.union(rows.join(broadcast_ranges, in_range, "anti"))
                if how == "anti"
                else filtered
            )
    return join_on_keys(rows, hint_shuffle_join(keys))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Run an inner or left join that spreads hot keys across ``salts`` buckets by hashing ``spread_by``.

    ``lookup`` is replicated once per salt and never broadcast. Adaptive query execution (AQE) splits any partition
    that is still oversized.
    """
    replicated = lookup.selectExpr("*", f"explode(sequence(0, {salts - 1})) AS _salt")
    return (
        _with_salt(rows, spread_by, salts)
        .join(hint_shuffle_join(replicated), [*keys, "_salt"], how)
        .drop("_salt")
    )


def fan_out_join(
    rows: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join that stays balanced even when skew appears only in the join output.

    AQE cannot detect output skew, so this uses one salt per task and replicates each key's ``details`` only to
    the salts present in its rows. ``rows`` is read twice and should be cheap to compute.
    """
    salted = _with_salt(rows, spread_by, get_task_count(rows.sparkSession, per_core=4))
    replicated = (
        salted.select(*keys, "_salt")
        .distinct()
        .join(hint_shuffle_join(details), list(keys))
    )
    return (
        hint_shuffle_join(salted)
        .join(hint_shuffle_join(replicated), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Add per-key aggregates to every row, like a window but without shuffling a whole key to one partition."""
    salted = _with_salt(rows, spread_by, get_task_count(rows.sparkSession, per_core=4))
    aggregated = aggregate(
        salted, keys, *agg_exprs, "collect_set(_salt) AS _salt"
    ).withColumn("_salt", F.explode("_salt"))
    return salted.join(hint_shuffle_join(aggregated), [*keys, "_salt"]).drop("_salt")


def _with_salt(rows: DataFrame, spread_by: Sequence[str], salts: int) -> DataFrame:
    return rows.selectExpr("*", f"pmod(hash({', '.join(spread_by)}), {salts}) AS _salt")


def cross_join_choices(
    rows: DataFrame,
    choices: DataFrame,
    spread_by: Sequence[str],
    max_shared_bytes: int = 1 << 22,
) -> DataFrame:
    """Cross join ``rows`` with user-supplied choices, such as bin sets or deployed models.

    The size of ``choices`` is computed first. Up to ``max_shared_bytes``, it is sent to every task as a scalar
    subquery, which avoids shuffling ``rows``. Anything larger falls back to a salted shuffle join.
    """
    size_bytes = choices.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if size_bytes > max_shared_bytes:
        return salted_join(
            rows, choices, [], spread_by, salts=get_task_count(rows.sparkSession)
        )
    return rows.select(
        "*", F.inline(choices.selectExpr("collect_list(struct(*))").scalar())
    )


def with_partition_count_hint(rows: DataFrame, key: str) -> DataFrame:
    """Record a partition count based on input file size, if it exceeds the default. Use before adding many columns.

    The count is stored in the column metadata of ``key``, so every later step on that key uses the same partitioning.
    """
    n_partitions = math.ceil(get_input_bytes(rows) / _INPUT_BYTES_PER_TASK)
    if n_partitions <= _get_partition_count(rows, key, TASKS_PER_CORE):
        return rows
    return rows.withMetadata(
        key, rows.schema[key].metadata | {_N_TASKS_METADATA_KEY: n_partitions}
    )


def _get_partition_count(rows: DataFrame, key: str, tasks_per_core: int) -> int:
    return max(
        get_task_count(rows.sparkSession, tasks_per_core),
        rows.select(key).schema[0].metadata.get(_N_TASKS_METADATA_KEY, 0),
    )


def repartition_by_series(rows: DataFrame, key: str = "symbol") -> DataFrame:
    """Hash-partition by the series key. Spark skips the shuffle if the rows are already partitioned this way.

    The partition count is fixed because AQE would size partitions by the narrow bars, not the wide feature rows.
    """
    return rows.repartition(_get_partition_count(rows, key, TASKS_PER_CORE), key)


def repartition_and_group(
    rows: DataFrame, keys: Sequence[str], tasks_per_core: int = 1
) -> GroupedData:
    """Repartition into a fixed number of partitions and group by ``keys`` for a Python UDF.

    AQE would size partitions by bytes, which is a poor proxy for the cost of fitting a model.
    """
    return rows.repartition(
        _get_partition_count(rows, keys[0], tasks_per_core), *keys
    ).groupBy(*keys)


def repartition_and_cogroup(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], tasks_per_core: int = 1
) -> PandasCogroupedOps:
    """Like :func:`repartition_and_group`, but cogroup two DataFrames.

    Re-aliasing the columns of ``other`` avoids ambiguous references when both sides share a source.
    """
    right = other.toDF(*other.columns).repartition(
        _get_partition_count(rows, keys[0], tasks_per_core), *keys
    )
    return repartition_and_group(rows, keys, tasks_per_core).cogroup(
        right.groupBy(*keys)
    )
