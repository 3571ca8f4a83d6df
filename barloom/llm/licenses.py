"""Detect licenses in a file tree using only Spark built-in functions.

Passages from headers, notices and license files are compared with templates by cosine similarity of sparse TF-IDF
vectors over unigrams and bigrams, computed as a join on the term. A file with no declaration inherits from the nearest
ancestor directory with license files, found by joining on path prefixes. Texts are read once and never shuffled,
passages are deduplicated before scoring, and every join on a passage or a directory is salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm.corpus import checkpoint_rows, unpack_passthrough, pack_passthrough
from barloom.llm.license_passages import (
    DENIES,
    MENTIONS,
    Template,
    nested_literal,
    with_passages,
)
from barloom.llm.license_templates import PROPRIETARY, TEMPLATES, UNRECOGNISED
from barloom.operators.relational import (
    aggregate,
    fan_out_join,
    first_per_key,
    hint_shuffle_join,
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*|\.(apache|bsd|cc0|[al]?gpl|isc|mit|mpl)[-v0-9.]*(clause)?)?"
    r"(\.(txt|md|rst|lesser|[0-9.]+(txt)?))?$"
)
# At or above this cosine similarity, a passage is a full match and suppresses lower-ranked matches inside it.
CLOSE_MATCH_THRESHOLD = 0.9
# Priority tiers for findings, best first. Only findings in the best tier present are reported.
_DECLARED, _DENIED, _RESERVED, _SILENT = range(4)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
    keep: Sequence[str] = ("path",),
) -> DataFrame:
    """Return ``keep``, ``license``, ``cosine`` and ``inherited_from`` for each input file (``path``, ``text``).

    ``templates`` are (license, text) pairs, as in ``license_templates``. A passage matches if its similarity is at
    least ``min_cosine`` and it contains all required terms. Among overlapping matches, the one with the most evidence
    wins, with ties broken by template order. ``license`` lists every license a file grants, sorted and joined by
    `` AND ``, even if the file offers a choice. ``cosine`` is the lowest of those licenses' best passage scores.

    An unmatched declaration adds ``NOASSERTION``. Without any declaration, the fallbacks are, in order: a denied
    license (``NOASSERTION``), a reservation of rights, and a license file with no matches (``NOASSERTION``). Only a
    file with none of these inherits. It gets all licenses of the nearest directory with license files, which is
    reported as ``inherited_from`` ("" for the root).

    Otherwise all three columns are null. A file with null or empty text can only inherit, and one with a null path
    cannot inherit. Templates match anywhere in texts of any length, regardless of line wrapping or comment markers,
    and the cost per byte is the same for thousands of notices as for one. Duplicate rows are preserved, and empty
    input gives empty output.
    """
    parsed_templates = [Template.of(*template) for template in templates]
    extracted = with_passages(
        _parse_paths(pack_passthrough(files, keep, "path", "text")), parsed_templates
    )
    indexed_files = checkpoint_rows(
        extracted.withColumn("file", F.monotonically_increasing_id()),
        "license-passages",
    )
    passages = indexed_files.selectExpr("file", "inline(passages)").selectExpr(
        "* EXCEPT (judged)", "judged.*", "xxhash64(template, words) AS passage"
    )
    unique_passages = first_per_key(
        passages.select("passage", "template", "words"), ["passage"], "passage"
    )
    scores = _score_passages(unique_passages, parsed_templates).filter(
        f"is_complete AND cosine >= {min_cosine}"
    )
    matches = fan_out_join(passages.drop("words"), scores, ["passage"], ["file"])
    declared = _select_best_tier(
        _resolve_matches(
            matches,
            max((len(template.words) for template in parsed_templates), default=0),
        ),
        "file",
    )

    fallback_expr = f"array(struct({_SILENT} AS tier, '{UNRECOGNISED}' AS license, double(NULL) AS cosine))"
    file_licenses = indexed_files.drop("passages").join(
        hint_shuffle_join(declared), "file", "left"
    )
    file_licenses = checkpoint_rows(
        file_licenses.withColumn(
            "found", F.expr(f"nvl(found, IF(is_license_file, {fallback_expr}, NULL))")
        ),
        "own-licenses",
    )
    resolved = fan_out_join(
        file_licenses,
        _resolve_inherited_licenses(file_licenses),
        ["directory"],
        ["file"],
        "left",
    ).selectExpr(
        "kept",
        "array_join(nvl(found, inherited.found).license, ' AND ') AS license",
        "array_min(nvl(found, inherited.found).cosine) AS cosine",
        "IF(found IS NULL, inherited.ancestor, NULL) AS inherited_from",
    )
    return unpack_passthrough(resolved, "license", "cosine", "inherited_from")


def _parse_paths(files: DataFrame) -> DataFrame:
    segments = F.array_remove(
        F.array_remove(F.split(F.regexp_extract("path", "(?s)^(.*)/", 1), "/"), ""), "."
    )
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    return files.withColumns(
        {"directory": F.array_join(segments, "/"), "is_license_file": is_license_file}
    ).drop("path")


def _extract_terms(passage: Column) -> Column:
    """Return the passage's unigrams and bigrams."""
    words = F.split(passage, " ")
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    return F.concat(words, F.array_compact(bigrams))


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return one row per template and term, with its ``idf`` across templates and L2-normalized TF-IDF ``weight``."""
    records = [
        {"license": t.license, "words": " ".join(t.words), "requires": t.requires}
        for t in templates
    ]
    template_array = nested_literal(
        records,
        "array<struct<license: string, words: string, requires: array<string>>>",
    )
    rows = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "own")
    )
    required = F.array_distinct(
        F.flatten(F.transform("own.requires", _extract_terms))
    ).alias("required")
    terms = rows.select(
        "template",
        "own.license",
        required,
        F.explode(_extract_terms(F.col("own.words"))).alias("term"),
    )
    term_freqs = aggregate(
        terms, ["template", "license", "required", "term"], "1 + ln(count(*)) AS tf"
    )
    idf = 1 + F.ln(
        (1 + len(templates)) / (1 + F.count("*").over(Window.partitionBy("term")))
    )
    return term_freqs.withColumn("idf", idf).selectExpr(
        "* EXCEPT (tf, required)",
        "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template)) AS weight",
        "array_contains(required, term) AS is_required",
        "size(required) AS n_required",
    )


def _score_passages(passages: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return each passage's ``license``, ``cosine`` and ``evidence`` (scalar projection onto the template vector)."""
    vectors = checkpoint_rows(
        _build_template_vectors(passages.sparkSession, templates), "license-templates"
    )
    terms = passages.select(
        "passage", "template", F.explode(_extract_terms(F.col("words"))).alias("term")
    )
    term_freqs = aggregate(
        terms, ["passage", "template", "term"], "1 + ln(count(*)) AS tf"
    )
    # The template set has a fixed size, so it is safe to broadcast. Out-of-vocabulary terms still add to the norm.
    weighted = term_freqs.join(
        F.broadcast(vectors.select("term", "idf").distinct()), "term", "left"
    ).selectExpr(
        "passage",
        "template",
        "term",
        f"tf * nvl(idf, 1 + ln(1 + {len(templates)}) / 2) AS value",
    )
    return aggregate(
        weighted.join(F.broadcast(vectors), ["template", "term"], "left"),
        ["passage"],
        "max(license) AS license",
        "round(sum(value * weight) / sqrt(sum(value * value)), 9) AS cosine",
        "round(sum(value * weight), 9) AS evidence",
        "count_if(is_required) = max(n_required) AS is_complete",
    )


def _resolve_matches(matches: DataFrame, max_words: int) -> DataFrame:
    """Resolve overlapping matches and return each file's findings: ``tier``, ``license`` and ``cosine``."""
    is_known = f"license != '{UNRECOGNISED}'"
    ranked = matches.filter(f"{is_known} OR stance != '{MENTIONS}'").selectExpr(
        "*",
        f"struct({is_known} AS is_known, evidence, -template AS earlier, -at AS sooner) AS rank",
    )
    window = f"OVER (PARTITION BY file ORDER BY at RANGE BETWEEN {max_words} PRECEDING AND {max_words} FOLLOWING)"
    neighbors_expr = (
        f"collect_list(struct(rank, first, last, at, stop, cosine)) {window} AS rivals"
    )
    is_suppressed = f"""exists(rivals, rival -> rival.rank > rank AND (rival.at < stop AND at < rival.stop
        OR rival.first < stop AND at < rival.last AND (rival.cosine >= {CLOSE_MATCH_THRESHOLD} OR NOT rank.is_known)))"""
    best_matches = ranked.selectExpr("*", neighbors_expr).filter(
        f"NOT {is_suppressed} AND stance != '{MENTIONS}'"
    )
    next_known_pos = (
        f"lead(IF({is_known}, at, NULL)) OVER (PARTITION BY file ORDER BY at)"
    )
    license_expr = f"""stack(2, IF(stance = '{DENIES}', '{UNRECOGNISED}', IF({is_known}, license, NULL)),
        IF(is_unanswered, '{UNRECOGNISED}', NULL)) AS license"""
    unmatched_expr = f"reach IS NOT NULL AND ({next_known_pos} <= stop + reach) IS NOT TRUE AS is_unanswered"
    findings = (
        best_matches.selectExpr("*", unmatched_expr)
        .selectExpr("file", "stance", "cosine", license_expr)
        .dropna(subset="license")
    )
    tier = f"IF(stance = '{DENIES}', {_DENIED}, IF(license = '{PROPRIETARY}', {_RESERVED}, {_DECLARED}))"
    return findings.selectExpr(
        "file", f"{tier} AS tier", "license", f"IF({is_known}, cosine, NULL) AS cosine"
    )


def _select_best_tier(findings: DataFrame, key: str) -> DataFrame:
    """Collect each key's distinct best-tier licenses into ``found``, whose size is bounded by the template count."""
    best_scores = aggregate(findings, [key, "tier", "license"], "max(cosine) AS cosine")
    grouped = aggregate(
        best_scores,
        [key],
        "sort_array(collect_list(struct(tier, license, cosine))) AS found",
    )
    return grouped.selectExpr(
        key, "filter(found, finding -> finding.tier = found[0].tier) AS found"
    )


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Return each directory's licenses ``inherited`` from its nearest ancestor with license files, including itself."""
    declared = _select_best_tier(
        file_licenses.filter("is_license_file").selectExpr(
            "directory AS ancestor", "inline(found)"
        ),
        "ancestor",
    )
    directories = (
        file_licenses.filter("directory IS NOT NULL").select("directory").distinct()
    )
    ancestors = directories.selectExpr(
        "directory", "explode(sequence(0, size(split(directory, '/')))) AS depth"
    )
    ancestors = ancestors.selectExpr(
        "*", "substring_index(directory, '/', depth) AS ancestor"
    )
    licensed_ancestors = fan_out_join(ancestors, declared, ["ancestor"], ["directory"])
    return aggregate(
        licensed_ancestors,
        ["directory"],
        "max_by(struct(ancestor, found), depth) AS inherited",
    )
