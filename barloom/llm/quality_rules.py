"""Quality rules as a bitmask ledger, in built-in functions only.

:func:`rule_ledger` reads the texts once and records every measurement and one failure bit per rule. Policies and
ablations then work on the bits alone, so a changed policy costs a pass over the ledger and none over the corpus.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.corpus import ID_COLUMNS, let, unpack_passthrough, pack_passthrough
from barloom.operators.relational import aggregate

_WHITESPACE = " \t\n\x0b\x0c\r"
_REPEAT_WINDOW = 8
_START_BITS = 31
MEASUREMENTS = (
    *("n_words", "word_chars", "n_repeat_words", "n_stutters"),
    *("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines"),
    *("n_symbols", "n_exclamations", "n_letterless_words", "n_shouted_words"),
)

# When a document fails each rule. A rule's place is its bit in stored ledgers, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_noise": "100 * n_symbols > 30 * n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "shouting": "100 * n_shouted_words > 50 * n_words OR 100 * n_exclamations > 50 * n_words",
    "few_letters": "100 * n_letterless_words > 40 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "short": "n_words < 50",
}
RULE_BITS = {rule: 1 << place for place, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. A published version is never changed; a new one is added."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bits of the policy's rules."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Whether a row of the ledger passes."""
        return F.col("failed_rules").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "symbol_noise",
        "stuttering",
        "shouting",
        "few_letters",
        "odd_word_length",
    ),
)
STRICT_POLICY = Policy(
    "v3", (*STANDARD_POLICY.rules, "repeated_lines", "bullet_list", "teasers", "short")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(docs: DataFrame, keep: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """One row per document: ``keep``, the ``MEASUREMENTS``, and ``failed_rules``, the sum of the failed ``BITS``.

    A null or empty text measures zero throughout and fails the length rules. Texts of any length are measured
    whole, repeated rows give repeated rows, and an empty table gives an empty ledger. Nothing is shuffled.
    """
    measured = _compute_part_metrics(
        _tokenize_texts(pack_passthrough(docs, keep, "text"))
    )
    # A generator, so that a filter on the bits is not rewritten into a second measuring of the text.
    ledger = measured.select("kept", F.inline(F.array(F.struct(*MEASUREMENTS))))
    bits = " + ".join(
        f"IF({failure}, {RULE_BITS[rule]}L, 0L)" for rule, failure in RULES.items()
    )
    return unpack_passthrough(
        ledger.withColumn("failed_rules", F.expr(bits)), *MEASUREMENTS, "failed_rules"
    )


def _tokenize_texts(rows: DataFrame) -> DataFrame:
    """Each text's ``words`` and ``lines``, and what can be counted without a lambda, so in generated code."""
    text = spaced = F.coalesce("text", F.lit(""))
    for space in _WHITESPACE[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    rows = rows.withColumns(
        {"text": text, "spaced": F.concat(F.lit(" "), spaced, F.lit(" "))}
    )
    rows = rows.selectExpr(
        "*",
        "split(spaced, ' ') AS pieces",
        "regexp_extract_all(text, '[#*$%&|<>!]', 0) AS marks",
    )
    return rows.select(
        "kept",
        F.array_remove("pieces", "").alias("words"),
        F.split("text", "\n").alias("lines"),
        (F.length("spaced") - F.size("pieces") + 1).alias("word_chars"),
        F.size(F.array_remove("marks", "!")).alias("n_symbols"),
        F.size("marks").alias("n_marks"),
        F.regexp_count("spaced", F.lit(r" [^\p{L} ]++(?= )")).alias(
            "n_letterless_words"
        ),
        F.regexp_count("spaced", F.lit(r"\p{Lu}\p{Lu}[^ ]*+")).alias("n_shouted_words"),
    )


def _compute_part_metrics(parts: DataFrame) -> DataFrame:
    words = F.col("words")
    lines = F.col("lines")
    space = F.lit(_WHITESPACE)

    def is_bullet(line: Column) -> Column:
        return F.ltrim(line, space).substr(1, 2).rlike(r"^[-*•‣◦]\s")

    values = {
        "n_words": F.size(words),
        "n_repeat_words": _count_repeated_words(words, F.col("hashes")),
        "n_stutters": F.size(
            F.filter(words, lambda word, place: word == F.get(words, place - 1))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(F.filter(lines, is_bullet)),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_exclamations": F.col("n_marks") - F.col("n_symbols"),
    }
    worded = F.filter(lines, lambda line: F.ltrim(line, space) != "")
    return parts.withColumns({"lines": worded, "hashes": _window_hashes(words)}).select(
        "kept",
        *(
            values.get(name, F.col(name)).cast("long").alias(name)
            for name in MEASUREMENTS
        ),
    )


def _window_hashes(words: Column) -> Column:
    """A hash of each window. Words are hashed once, and runs of 1, 2 and 4 are then joined with the next such run."""

    def doubled(runs: Column, width: int) -> Column:
        return F.transform(
            runs,
            lambda run, place: run.bitwiseXOR(
                F.shiftleft(F.get(runs, place + width), width)
            ),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for step in range(_REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(doubled, width=1 << step))
    return F.slice(
        hashes, 1, F.greatest(F.size(words) - (_REPEAT_WINDOW - 1), F.lit(0))
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """How many words lie in a window that occurs twice.

    Most texts have none, which distinct hashes prove. In the others, the windows that share 33 bits of their
    hash are compared word by word, so a collision costs time and never changes the count.
    """

    def twins(entries: Column, key: Callable[[Column], Column]) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return key(entry).isin(
                key(F.get(entries, place - 1)), key(F.get(entries, place + 1))
            )

        return F.filter(entries, has_twin)

    def spelled_out(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        window = F.concat_ws(
            " ", *(F.get(words, start + step) for step in range(_REPEAT_WINDOW))
        )
        return F.struct(
            F.shiftright(entry, _START_BITS),
            window.alias("window"),
            start.alias("start"),
        )

    def covered(found: Column) -> Column:
        added = F.transform(
            found,
            lambda start, place: F.least(
                start - F.get(found, place - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    placed = F.transform(
        hashes, lambda value, start: F.shiftleft(value, _START_BITS).bitwiseOR(start)
    )
    suspects = let(
        F.sort_array(placed),
        partial(twins, key=lambda entry: F.shiftright(entry, _START_BITS)),
    )
    repeated = let(
        F.sort_array(F.transform(suspects, spelled_out)),
        partial(twins, key=lambda entry: entry["window"]),
    )
    exact = let(F.sort_array(repeated["start"]), covered)
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), exact).otherwise(0)


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """What each rule of each policy costs, from the counts per distinct bitmask.

    ``n_failed`` documents fail the rule. ``n_recovered`` documents with ``words_recovered`` words fail no other rule
    of the policy, and would join its ``n_kept`` without this one. ``always_with`` has the bits of the rules that
    fail whenever this one does, and is null if it never fails. An empty ledger gives no rows.
    """
    masks = aggregate(
        ledger, ["failed_rules"], "count(*) AS n", "sum(n_words) AS words"
    )
    cases = ", ".join(
        f"struct('{policy.version}' AS policy, '{rule}' AS rule, {policy.mask}L AS mask, {RULE_BITS[rule]}L AS bit)"
        for policy in policies
        for rule in policy.rules
    )
    return aggregate(
        masks.selectExpr("*", f"inline(array({cases}))"),
        ["policy", "rule"],
        "sum(n) AS n_documents",
        "sum(IF(failed_rules & mask = 0, n, 0)) AS n_kept",
        "sum(IF(failed_rules & bit != 0, n, 0)) AS n_failed",
        "sum(IF(failed_rules & mask = bit, n, 0)) AS n_recovered",
        "sum(IF(failed_rules & mask = bit, words, 0)) AS words_recovered",
        "bit_and(IF(failed_rules & bit != 0, failed_rules ^ bit, NULL)) AS always_with",
    )
