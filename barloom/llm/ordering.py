"""Global sorting and row numbering without shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.corpus import checkpoint_rows
from barloom.operators.relational import aggregate, hint_shuffle_join


def range_partition_and_sort(
    df: DataFrame, sort_cols: Sequence[str], n_ranges: int
) -> DataFrame:
    """Range-partition and sort the rows by ``sort_cols``, ascending with nulls first.

    The source partition id is used as a salt. Rows with equal sort keys can therefore be split across ranges, and a
    retried task sends each row to the same range as before.
    """
    salted = df.withColumn("_origin", F.spark_partition_id())
    return (
        salted.repartitionByRange(n_ranges, *sort_cols, "_origin")
        .sortWithinPartitions(*sort_cols)
        .drop("_origin")
    )


def with_group_index(
    df: DataFrame, group_col: str, sort_cols: Sequence[str], n_ranges: int
) -> DataFrame:
    """Add each row's zero-based index in its group as ``place``, and the group's row count as ``size``.

    ``group_col`` must not contain nulls. Each range partition numbers its own rows, so the cumulative sum only needs
    one count per group and partition.
    """
    sorted_df = range_partition_and_sort(
        df, [group_col, *sort_cols], n_ranges
    ).withColumn("_range", F.spark_partition_id())
    numbered_df = checkpoint_rows(
        sorted_df.withColumn("_no", F.monotonically_increasing_id()), "ranges"
    )
    offsets_df = aggregate(
        numbered_df, [group_col, "_range"], "min(_no) AS _first", "count(*) AS n"
    ).selectExpr(
        group_col,
        "_range",
        f"sum(n) OVER (PARTITION BY {group_col} ORDER BY _range) - n - _first AS _shift",
        f"sum(n) OVER (PARTITION BY {group_col}) AS size",
    )
    return numbered_df.join(
        hint_shuffle_join(offsets_df), [group_col, "_range"]
    ).selectExpr(*df.columns, "_no + _shift AS place", "size")
