"""Secret detection with a trigram inverted index, using only built-in Spark functions.

Each rule's regex is compiled to a Boolean query over trigrams. Postings are bitmaps of 64 consecutive IDs, so a
query takes a few ANDs and ORs per block and no posting list is ever collected in one place. The regex itself
runs only on candidate documents; a rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.corpus import (
    ID_COLUMNS,
    select_exact_columns,
    let,
    checkpoint_rows,
    unpack_passthrough,
    pack_passthrough,
)
from barloom.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from barloom.operators.relational import hint_shuffle_join

# Non-numeric IDs are hashed. Collisions are safe because they only produce extra candidates.
_NUMERIC_DOC_ID = "coalesce(try_cast(string(doc_id) AS bigint), xxhash64(doc_id))"
_BLOCK_ID = f"shiftright({_NUMERIC_DOC_ID}, 6)"
_MEMBER_BITMASK = f"shiftleft(1L, CAST({_NUMERIC_DOC_ID} & 63 AS int))"
_CUMSUM_CHUNK_SIZE = 256


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped. The pattern must not match the
    empty string. If ``min_length`` is set, the pattern must not depend on text outside the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Patterns for the documented formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,32}-----)?",
    ),
    SecretRule("url", r"(?<=://)[^\s:/@]{1,64}:[^\s/@]{3,128}(?=@)"),
)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with a ``members`` bitmap per ``trigram`` (3 lowercased bytes) and ``block`` of 64 IDs.

    If ``trigrams`` is given, only those are indexed. Rows with the same ID share a bit, and a null ID shares the bit
    of ID 0. This can cause false positives but never false negatives.
    """
    texts = select_exact_columns(docs, "doc_id", "text").selectExpr(
        f"{_BLOCK_ID} AS block",
        f"{_MEMBER_BITMASK} AS member",
        "CAST(lower(text) AS binary) AS data",
    )
    positions_df = texts.selectExpr(
        "*", "explode(sequence(1, greatest(length(data) - 2, 1))) AS place"
    )
    trigrams_df = positions_df.selectExpr(
        "CAST(substring(data, place, 3) AS string) AS trigram", "block", "member"
    )
    should_index = (
        F.octet_length("trigram") == 3
        if trigrams is None
        else F.col("trigram").isin(sorted(trigrams))
    )
    return (
        trigrams_df.filter(should_index)
        .groupBy("trigram", "block")
        .agg(F.bit_or("member").alias("members"))
    )


def candidates(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return the blocks that match any query. ``bitmaps`` holds one bitmap of matching documents per query."""

    def build_bitmap(term: str | Query) -> Column:
        if isinstance(term, str):
            return F.coalesce(F.try_element_at("members", F.lit(term)), F.lit(0))
        bitwise_op = "bitwiseAND" if term.needs_all else "bitwiseOR"
        return reduce(
            lambda left, right: getattr(left, bitwise_op)(right),
            map(build_bitmap, term.terms),
        )

    query_postings = postings.filter(
        F.col("trigram").isin(sorted(_collect_trigrams(queries)))
    )
    bitmap_by_trigram = F.map_from_entries(
        F.collect_list(F.struct("trigram", "members"))
    )
    blocks = query_postings.groupBy("block").agg(bitmap_by_trigram.alias("members"))
    bitmaps_df = blocks.select(
        "block", F.array(*map(build_bitmap, queries)).alias("bitmaps")
    )
    return bitmaps_df.filter(F.exists("bitmaps", lambda bitmap: bitmap != 0))


def _collect_trigrams(queries: Sequence[Query]) -> set[str]:
    return set().union(*(query.trigrams() for query in queries))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    keep: Sequence[str] = ID_COLUMNS,
    postings: DataFrame | None = None,
    max_broadcast: int = 200_000,
) -> DataFrame:
    """Return one row per document with the ``keep`` columns, ``secrets`` (kind, start, end) and ``redacted`` text.

    Spans are zero-based, end-exclusive code point offsets, sorted by start and then by rule order. Spans from
    different rules may overlap. Pass ``postings`` to reuse a stored index of the same documents. Candidate blocks
    are broadcast if there are at most ``max_broadcast`` of them; otherwise a shuffle join is used.

    Null or empty text has no secrets and is returned unchanged. Texts are never truncated, rows with null or
    duplicate IDs are scanned independently, and empty input returns no rows.
    """
    df = pack_passthrough(docs, keep, "doc_id", "text")
    query_by_rule = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    is_candidate = dict.fromkeys(rules, F.lit(True))
    if query_by_rule:
        queries = list(query_by_rule.values())
        postings = (
            build_trigram_index(df, _collect_trigrams(queries))
            if postings is None
            else postings
        )
        blocks = checkpoint_rows(candidates(postings, queries), "secret-candidates")
        hinted_blocks = (
            F.broadcast(blocks)
            if blocks.count() <= max_broadcast
            else hint_shuffle_join(blocks)
        )
        df = df.withColumn("block", F.expr(_BLOCK_ID)).join(
            hinted_blocks, "block", "left"
        )
        is_candidate |= {
            rule: F.expr(f"bitmaps[{i}] & {_MEMBER_BITMASK} != 0")
            for i, rule in enumerate(query_by_rule)
        }

    text = F.col("text")
    rule_spans = [
        F.when(
            F.coalesce(is_candidate[rule], F.lit(False)) & text.rlike(rule.pattern),
            _find_match_spans(text, rule, rule_index),
        )
        for rule_index, rule in enumerate(rules)
    ]
    secrets = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans)))),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    secrets_df = df.select("kept", "text", F.explode(F.array(secrets)).alias("secrets"))
    return unpack_passthrough(
        secrets_df.withColumn("redacted", _redact(text, F.col("secrets"))),
        "secrets",
        "redacted",
    )


def _find_match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Derive match spans from the cumulative lengths of matches and gaps, since Spark returns only the matched text."""
    pattern = F.lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        span = F.struct(
            start.alias("start"),
            F.lit(rule_index),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )
        if not rule.min_length:
            return span
        return F.when(
            F.length(F.regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_length,
            span,
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = let(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _cumulative_sums,
        )
        return F.array_compact(F.zip_with(matches, ends, build_span))

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty array, computed in chunks because each append copies the array."""

    def accumulate_chunk(chunk: Column, initial: Column) -> Column:
        sums = F.aggregate(
            chunk,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.slice(sums, 2, _CUMSUM_CHUNK_SIZE)

    def append_chunk(acc: Column, start: Column) -> Column:
        total = F.element_at(F.element_at(acc, -1), -1)
        return F.array_append(
            acc, accumulate_chunk(F.slice(numbers, start, _CUMSUM_CHUNK_SIZE), total)
        )

    chunk_starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_CUMSUM_CHUNK_SIZE))
    zero = F.array(F.array(F.lit(0))).cast("array<array<int>>")
    return F.slice(
        F.flatten(F.aggregate(chunk_starts, zero, append_chunk)), 2, F.size(numbers)
    )


def _redact(text: Column, spans: Column, placeholder: str = "<SECRET>") -> Column:
    """Replace each group of overlapping spans with a single placeholder.

    With starts and ends sorted independently, the text between the k-th end and the next start is outside all spans.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(spans["start"], F.length(text))

    def extract_gaps(chars: Column) -> Column:
        return F.zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: F.when(a <= b, F.array_join(F.slice(chars, a + 1, b - a), "")),
        )

    return F.when(
        F.size(spans) > 0,
        F.array_join(let(F.split(text, ""), extract_gaps), placeholder),
    ).otherwise(text)
