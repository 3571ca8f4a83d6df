import random
import re
from itertools import product

import pytest

from barloom.llm import audit_trails
from barloom.llm.audit_trails import Trail, find_min_cost_edits
from barloom.llm.conversations import repair_conversations, repair_report
from tests.llm.repairs_by_hand import TURNS_SCHEMA, generate_conversations, build_report
from tests.llm.texts import sort_rows, generate_text, with_conflicting_columns

# Synthetic chat turns.
EDGE_CASE_TURNS = [
    (None, 1, "assistant", "Yes."),
    (None, 0, "user", "Anyone?"),
    (-1, None, None, None),
    (-2, -(2**63), "user", generate_text(1, 60_000)),
    (-2, 2**63 - 1, "assistant", "." + " " * 200_000),
    *[(-3, 4, "user", "Again.")] * 150,
]


def enumerate_edit_scripts(signature):
    """Yield the cost and audit string of every valid edit script with at most one insertion per gap."""
    gap_options = [("", "", 0), ("I", "u", 5), ("I", "a", 5)]
    slots = [gap_options]
    for role, violation in zip(signature[::2], signature[1::2]):
        penalty = 5 * (violation == "t")
        options = (
            []
            if violation in "bd"
            else [
                ("K", role, penalty),
                ("R", "u", penalty + 1),
                ("R", "a", penalty + 1),
            ]
        )
        slots += [[("D", "", 2), *options], gap_options]
    for script in product(*slots):
        edits, roles, costs = zip(*script)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(costs), "".join(edits).encode()


def test_min_cost_edits_match_brute_force():
    rows = [role + violation for role in "sua " for violation in "-tb"]
    rng = random.Random(0)
    signatures = [
        "".join(combo) for size in range(3) for combo in product(rows, repeat=size)
    ]
    for signature in [
        *signatures,
        *("".join(rng.choices(rows, k=size)) for size in [3] * 100 + [4] * 20),
    ]:
        cost, trail = min(find_min_cost_edits(signature).values())
        assert (cost, trail.edits()) == min(
            enumerate_edit_scripts(signature)
        ), signature


@pytest.mark.parametrize("modulus", [2**61 - 1, 3, 1])
def test_trails_compare_lexicographically_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audit_trails, "_MODULUS", modulus)
    rng, trails = random.Random(1), [Trail()]
    for _ in range(1500):
        trails.append(Trail(rng.choice(trails[-6:]), rng.choice(b"DK")))
    for left, right in zip(rng.choices(trails, k=2000), rng.choices(trails, k=2000)):
        assert (left < right) == (left.edits() < right.edits())


def test_node_count_stays_linear_with_many_cost_ties(monkeypatch):
    init_calls, original_init = [], Trail.__init__
    monkeypatch.setattr(
        Trail, "__init__", lambda *args: init_calls.append(1) or original_init(*args)
    )
    cost, trail = min(find_min_cost_edits("u-" * 20_001).values())
    assert (cost, trail.edits()) == (10_002, b"D" + b"KR" * 10_000)
    assert len(init_calls) < 15 * 20_001


@pytest.mark.parametrize("piece_bytes", [4 << 20, 8000])
def test_report_matches_reference_regardless_of_chunk_size(spark, piece_bytes):
    turns = [
        *generate_conversations(1, 300, 9),
        *generate_conversations(2, 4, 300),
        *EDGE_CASE_TURNS,
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(turns, TURNS_SCHEMA).repartition(3),
        "id",
        "piece",
        "is_seen",
        "rows",
        "ROLE",
    )
    repaired_df = repair_conversations(turns_df, piece_bytes)
    expected_ids_df = spark.createDataFrame(
        [(5,), (5,), (None,), (1000,)], "conv_id long"
    )
    assert sort_rows(repair_report(repaired_df, expected_ids_df)) == sort_rows(
        build_report(turns, [5])
    )
    max_chunk_rows = repaired_df.selectExpr("max(length(replace(audit, 'I')))").first()[
        0
    ]
    assert max_chunk_rows <= piece_bytes // 1024 + 1


def test_repairs_example_conversation(spark):
    # Synthetic chat turns.
    turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And th"),
    ]
    turns_df = spark.createDataFrame(
        [(7, 2 * i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    [row] = repair_conversations(turns_df).collect()
    assert (
        row.audit,
        row.cost,
        row.gaps,
        row.duplicate,
        row.truncated,
        row.illegal,
    ) == ("KKDRD", 5, 4, 1, 1, 3)
    assert list(map(tuple, row.turns)) == [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("assistant", "Hello."),
    ]


def test_empty_input_returns_empty_report(spark):
    assert (
        repair_report(
            repair_conversations(spark.createDataFrame([], TURNS_SCHEMA))
        ).count()
        == 0
    )
