"""Minimum-cost repair of conversation structure, with an audit trail of the edits.

Each row is flagged with the first defect that applies: *blank* if it contains only ASCII whitespace, *duplicate* if
its role and text appear earlier in the conversation, and *truncated* unless it ends in ``.``, ``!`` or ``?``. The
edits are Keep (cost 0), Rerole to user or assistant (1), Delete (2, required for blank and duplicate rows) and Insert
an empty turn (5). Retaining a truncated row costs an extra 5. A repaired conversation is either empty or an optional
system turn followed by one or more complete exchanges. Roles are identified by their first letter.

Spark detects the defects, sorts the rows and applies the edits; the Python solver receives two characters per row
and no text. A conversation too large for one task is split into pieces. Each piece is solved from every entry state,
and the solutions are combined along the minimum-cost path. The result does not depend on the split points.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barloom.functions.arrow import ddl_to_arrow_schema
from barloom.llm.audit_trails import (
    BLANK,
    DUPLICATE,
    SOUND,
    START,
    STATES,
    TRUNCATED,
    find_min_cost_path,
    find_min_cost_edits,
    replay_audit,
)
from barloom.llm.corpus import select_exact_columns, checkpoint_rows
from barloom.llm.ordering import range_partition_and_sort
from barloom.operators.relational import (
    aggregate,
    filter_by_keys,
    hint_shuffle_join,
    with_aggregates,
)
from barloom.session import get_task_count

PIECE_BYTES = 4 << 20
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_PIECES_PER_RANGE = 16
_SHAPES_REMEMBERED = 1 << 15
_LONGEST_REMEMBERED = 32
# Estimated row size, used to size pieces: the text plus per-row memory overhead for dynamic programming.
_ROW_BYTES_EXPR = "octet_length(text) + 1024L"
_SORTED_ROWS_EXPR = (
    "sort_array(collect_list(struct(turn, role, text, is_seen))) AS rows"
)
_BOUNDARY_TYPE = "struct<turn: bigint, role: string>"
_PLAN_SCHEMA = "cost long, audit string, steps array<struct<source: int, role: string>>"
_TRANSITIONS_TYPE = "array<array<struct<state: int, cost: long>>>"
_MAX_LONG = (1 << 63) - 1


def repair_conversations(turns: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Repair every conversation in a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per conversation, or one row per ``piece`` with ``is_split`` set if it exceeds ``piece_bytes``.
    Each row has the repaired ``turns`` (role, text), the ``audit`` string of edit initials (cost ties are broken
    alphabetically), its ``cost``, and the input's defect counts: ``gaps`` in the turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` rows, and ``illegal`` role transitions. Combining a conversation's pieces in
    order gives its full result.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as empty, and rows
    with a null id form one conversation. A repeated row counts as a duplicate. Texts are never split, other columns
    are ignored, and empty input returns no rows.
    """
    rows = select_exact_columns(turns, "conv_id", "turn", "role", "text").selectExpr(
        "struct(conv_id) AS id",
        "bigint(turn)",
        "nvl(string(role), '') AS role",
        "nvl(text, '') AS text",
    )
    sizes = aggregate(rows, ["id"], f"sum({_ROW_BYTES_EXPR}) AS weight")
    large = checkpoint_rows(
        sizes.where(f"weight > {piece_bytes}"), "large-conversations"
    )
    if (large_bytes := large.agg(F.sum("weight")).first()[0]) is None:
        return _repair_pieces(_group_small_conversations(rows))
    pieces = _pieces(
        filter_by_keys(rows, large.select("id")),
        large_bytes // piece_bytes,
        piece_bytes,
    )
    return _repair_pieces(
        _group_small_conversations(filter_by_keys(rows, large.select("id"), "anti"))
    ).union(_repair_pieces(_with_boundary_states(pieces)))


def _group_small_conversations(rows: DataFrame) -> DataFrame:
    """Group each conversation into one piece with a single shuffle. Each must be known to fit in a task."""
    is_seen_expr = (
        "row_number() OVER (PARTITION BY id, role, text ORDER BY turn) > 1 AS is_seen"
    )
    return _with_shape(
        aggregate(
            rows.repartition("id").selectExpr("*", is_seen_expr),
            ["id"],
            _SORTED_ROWS_EXPR,
        )
    ).selectExpr(
        "*",
        "0L AS piece",
        "false AS is_split",
        f"{START} AS entry",
        "int(NULL) AS exit",
        "true AS is_last",
        f"CAST(NULL AS {_BOUNDARY_TYPE}) AS before",
    )


def _pieces(rows: DataFrame, n_pieces: int, piece_bytes: int) -> DataFrame:
    """Split large conversations into pieces. No task has to hold a whole conversation or all duplicates of a row."""
    with_ids = checkpoint_rows(
        rows.withColumn("row_id", F.monotonically_increasing_id()), "large-turns"
    )
    with_first = with_aggregates(
        with_ids,
        ["id", "role", "text"],
        ["row_id"],
        "min(struct(turn, row_id)) AS earliest",
    )
    flagged = with_first.selectExpr(
        *rows.columns, "row_id != earliest.row_id AS is_seen"
    )
    n_ranges = max(get_task_count(rows.sparkSession), n_pieces // _PIECES_PER_RANGE)
    ordered = range_partition_and_sort(
        flagged, ["id", "turn", "role", "text", "is_seen"], n_ranges
    )
    with_part = checkpoint_rows(
        ordered.selectExpr("*", "spark_partition_id() AS part"), "ordered-turns"
    )
    running_bytes = f"sum({_ROW_BYTES_EXPR}) OVER (PARTITION BY id, part ORDER BY turn, role, text, is_seen ROWS UNBOUNDED PRECEDING)"
    with_piece = with_part.selectExpr(
        "*",
        f"shiftleft(bigint(part), 32) + ({running_bytes} - 1) DIV {piece_bytes} AS piece",
    )
    return checkpoint_rows(
        _with_shape(
            aggregate(with_piece, ["id", "part", "piece"], _SORTED_ROWS_EXPR).drop(
                "part"
            )
        ),
        "conversation-pieces",
    )


def _with_shape(pieces: DataFrame) -> DataFrame:
    defect = rf"""CASE WHEN row.text NOT RLIKE r'[^\x20\x09-\x0D]' THEN '{BLANK}' WHEN row.is_seen THEN '{DUPLICATE}'
                      WHEN row.text NOT RLIKE r'[.!?][\x20\x09-\x0D]*+\z' THEN '{TRUNCATED}' ELSE '{SOUND}' END"""
    return pieces.selectExpr(
        "*",
        f"array_join(transform(rows, row -> rpad(row.role, 1) || {defect}), '') AS shape",
    )


def _with_boundary_states(pieces: DataFrame) -> DataFrame:
    """Add each piece's entry and exit states, from the minimum-cost path over 16 transition costs per piece."""
    transitions_type = ddl_to_arrow_schema(f"ways {_TRANSITIONS_TYPE}").types[0]

    @F.arrow_udf(_TRANSITIONS_TYPE)
    def compute_transitions(shapes: pa.Array, is_last_flags: pa.Array) -> pa.Array:
        def get_exit_costs(
            shape: str, entry: int, is_last: bool
        ) -> list[tuple[int, int]]:
            solutions = find_min_cost_edits(shape, entry, is_last)
            return [
                (state, solutions[state][0])
                for state in sorted(solutions, key=lambda state: solutions[state][1])
            ]

        inputs = zip(shapes.to_pylist(), is_last_flags.to_pylist())
        return pa.array(
            [
                [get_exit_costs(shape, entry, is_last) for entry in STATES]
                for shape, is_last in inputs
            ],
            transitions_type,
        )

    def assign_states(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        transitions = (
            [[tuple(edge.values()) for edge in edges] for edges in piece.as_py()]
            for piece in table["ways"]
        )
        states = pa.array([START, *find_min_cost_path(transitions)], pa.int32())
        return (
            table.drop_columns("ways")
            .append_column("entry", states[:-1])
            .append_column("exit", states[1:])
        )

    piece_window = "OVER (PARTITION BY id ORDER BY piece)"
    boundaries = pieces.selectExpr(
        "id", "piece", "element_at(rows, -1) AS final"
    ).selectExpr(
        "id",
        "piece",
        f"lag(struct(final.turn, final.role)) {piece_window} AS before",
        f"lead(piece) {piece_window} IS NULL AS is_last",
    )
    shapes = pieces.select("id", "piece", "shape").join(
        hint_shuffle_join(boundaries), ["id", "piece"]
    )
    repartitioned = shapes.repartition(get_task_count(pieces.sparkSession), "piece")
    with_costs = repartitioned.select(
        *boundaries.columns, compute_transitions("shape", "is_last").alias("ways")
    )
    schema = boundaries.selectExpr(
        "*", "int(NULL) AS entry", "int(NULL) AS exit"
    ).schema
    boundary_states = with_costs.groupBy("id").applyInArrow(assign_states, schema)
    return pieces.join(hint_shuffle_join(boundary_states), ["id", "piece"]).withColumn(
        "is_split", F.lit(True)
    )


def _plan_repair(shape: str, entry: int, end: int | None, is_last: bool) -> tuple:
    solutions = find_min_cost_edits(shape, entry, is_last)
    cost, trail = min(solutions.values()) if end is None else solutions[end]
    audit = trail.edits()
    return cost, audit.decode(), list(replay_audit(shape, audit, entry))


def _repair_pieces(pieces: DataFrame) -> DataFrame:
    plan_type = pa.struct(ddl_to_arrow_schema(_PLAN_SCHEMA))

    @F.arrow_udf(_PLAN_SCHEMA)
    def plan_repairs(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        plan_cached = lru_cache(_SHAPES_REMEMBERED)(_plan_repair)
        for columns in batches:
            inputs = zip(*(column.to_pylist() for column in columns))
            plans = [
                (plan_cached if len(args[0]) <= _LONGEST_REMEMBERED else _plan_repair)(
                    *args
                )
                for args in inputs
            ]
            yield pa.array(plans, plan_type)

    def sum_adjacent(term: str, zero: str) -> str:
        previous = (
            "IF(i = 0, before, struct(get(rows, i - 1).turn, get(rows, i - 1).role))"
        )
        pairs = f"transform(rows, (row, i) -> struct(row.turn, row.role, {previous} AS earlier))"
        return f"aggregate({pairs}, {zero}, (total, row) -> total + nvl({term}, 0))"

    def count_defects(defect: str) -> str:
        return f"bigint(size(filter(regexp_extract_all(shape, '(?s).(.)'), fault -> fault = '{defect}')))"

    n_gaps = sum_adjacent(
        "greatest(CAST(row.turn AS decimal(20)) - row.earlier.turn - 1, 0)",
        "0::decimal(38)",
    )
    n_illegal = sum_adjacent(
        "int(rpad(row.earlier.role, 1) || rpad(row.role, 1) NOT IN ('su', 'ua', 'au'))",
        "0L",
    )
    source_row = "get(rows, step.source)"
    repaired_turn = f"struct(nvl(step.role, {source_row}.role) AS role, nvl({source_row}.text, '') AS text)"
    return pieces.withColumn(
        "plan", plan_repairs("shape", "entry", "exit", "is_last")
    ).selectExpr(
        "id.conv_id",
        "piece",
        "is_split",
        f"bigint(least({n_gaps}, {_MAX_LONG})) AS gaps",
        f"{count_defects(BLANK)} AS blank",
        f"{count_defects(DUPLICATE)} AS duplicate",
        f"{count_defects(TRUNCATED)} AS truncated",
        f"{n_illegal} AS illegal",
        "plan.cost",
        "plan.audit",
        f"transform(plan.steps, step -> {repaired_turn}) AS turns",
    )


def repair_report(repaired: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return one row per conversation: counts, ``audit``, and the ``repaired_sha256`` of its ``role:text`` lines.

    A ``conv_id`` in ``expected`` with no rows gets zero counts, an empty audit and the digest of the empty string.
    Gap counts are capped at the maximum long value. SHA-256 is sequential, so the pieces of a large conversation are
    streamed through a single task, which holds only the current piece and the audit in memory.
    """
    lines_expr = "array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\\n') AS lines"
    with_lines = repaired.selectExpr(
        "conv_id", "piece", "is_split", *COUNT_COLUMNS, "audit", lines_expr
    )
    unsplit = with_lines.where("NOT is_split").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", "sha2(lines, 256) AS repaired_sha256"
    )
    schema = to_arrow_schema(unsplit.schema)

    def merge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_pieces in groupby(pieces, key=lambda piece: piece["conv_id"]):
            counts, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for piece in conv_pieces:
                counts = {
                    name: min(count + piece[name], _MAX_LONG)
                    for name, count in counts.items()
                }
                audits.append(piece["audit"])
                if piece["lines"]:
                    digest.update((separator + piece["lines"]).encode())
                    separator = "\n"
            totals = counts | {
                "conv_id": conv_id,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([totals], schema)

    report = unsplit
    if not (split := with_lines.where("is_split")).isEmpty():
        sorted_pieces = split.repartition("conv_id").sortWithinPartitions(
            "conv_id", "piece"
        )
        report = unsplit.union(sorted_pieces.mapInArrow(merge_pieces, unsplit.schema))
    if expected is None:
        return report
    ids = (
        select_exact_columns(expected, "conv_id")
        .selectExpr("struct(conv_id) AS id")
        .distinct()
    )
    keyed = report.selectExpr("struct(conv_id) AS id", "* EXCEPT (conv_id)")
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        keyed.join(hint_shuffle_join(ids), "id", "full")
        .selectExpr("id.conv_id", "* EXCEPT (id)")
        .fillna(defaults)
    )
