"""Python reference implementation of conversation repair using full audit strings, plus synthetic chat turns."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"


def generate_conversations(seed, count, max_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
        "😀",
    ]
    endings = [".", ".", ".", "!", "? \n", "", ".\xa0", ".\x85"]
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, turn + 3, -turn]),
            rng.choice(roles),
            rng.choice(
                [f"Té{rng.randrange(max_turns)}{rng.choice(endings)}"] * 12
                + [None, "", WHITESPACE, "Hi."]
            ),
        )
        for conv_id in range(seed * 1000, seed * 1000 + count)
        for turn in range(rng.randint(max_turns // 8 + 1, max_turns))
    ]


def find_violations(rows):
    violations, seen = [], set()
    for _, role, text in rows:
        trimmed = text.strip(WHITESPACE)
        violations.append(
            "b"
            if not trimmed
            else "d" if (role, text) in seen else "-" if trimmed[-1] in ".!?" else "t"
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(rows):
    """Return the cost, audit string and lines of the minimum-cost repair, solving backwards from the last row.

    ``prev_role`` is the role initial of the previous turn in the repaired output.
    """
    violations = find_violations(rows)

    @cache
    def solve(pos, prev_role, insertions):
        def apply_edit(cost, edit, role, text):
            suffix = solve(
                pos + (edit != "I"), role[:1], insertions + 1 if edit == "I" else 0
            )
            return cost + suffix[0], edit + suffix[1], (f"{role}:{text}", *suffix[2])

        expected_role = "assistant" if prev_role == "u" else "user"
        candidates = [apply_edit(5, "I", expected_role, "")] if insertions < 2 else []
        if pos == len(rows):
            return min([*candidates, (0 if prev_role in ("", "a") else 10**9, "", ())])
        (_, role, text), (cost, audit, lines) = rows[pos], solve(pos + 1, prev_role, 0)
        candidates.append((cost + 2, "D" + audit, lines))
        if violations[pos] in "-t":
            candidates.append(
                apply_edit(1 + 5 * (violations[pos] == "t"), "R", expected_role, text)
            )
            if role[:1] == expected_role[0] or (prev_role, role[:1]) == ("", "s"):
                candidates.append(
                    apply_edit(5 * (violations[pos] == "t"), "K", role, text)
                )
        return min(candidates)

    for pos in reversed(range(len(rows))):
        for prev_role in ("", "s", "u", "a"):
            solve(pos, prev_role, 0)
    cost, audit, lines = solve(0, "", 0)
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return cost, audit, lines


def build_report(turns, expected_ids=()):
    conversations = {conv_id: [] for conv_id in expected_ids}
    for conv_id, turn, role, text in turns:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        rows.sort(
            key=lambda row: (
                row[0] is not None,
                row[0] or 0,
                row[1].encode(),
                row[2].encode(),
            )
        )
        turn_numbers = {turn for turn, _, _ in rows if turn is not None}
        violations = find_violations(rows)
        gaps = (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1
            )
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        )
        cost, audit, lines = find_min_cost_repair(rows)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        yield conv_id, gaps, *map(
            violations.count, "bdt"
        ), illegal_transitions, cost, audit, digest
