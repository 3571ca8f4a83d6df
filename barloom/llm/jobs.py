"""Report jobs, one per operator, that run over the full ``documents`` table and replace large outputs with digests.

Each job takes a Spark session and a data directory and returns one row per document. Span offsets are in code points
and end-exclusive. Digests are SHA-256 in lowercase hex.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import (
    bpe,
    kneser_ney,
    merkle,
    neighbour_voting,
    pii,
    quality_rules,
    secret_scan,
    toxicity,
)
from barloom.llm.conversations import repair_conversations, repair_report
from barloom.llm.corpus import select_exact_columns, read_documents
from barloom.llm.decontamination import find_contamination
from barloom.llm.jaccard_join import JaccardJoin
from barloom.llm.labelled import is_held_out
from barloom.llm.licenses import scan_licenses
from barloom.llm.pii_candidates import STRICT_KINDS
from barloom.llm.shingles import SimilarityConfig
from barloom.llm.token_store import TokenStore


def jaccard_components(
    spark: SparkSession, data_dir: str, words: int = 3, percent: int = 90
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its near-duplicate cluster."""
    return JaccardJoin.of(
        read_documents(spark, data_dir), SimilarityConfig(words, percent)
    ).components()


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``spans``, with counts and a digest of the three base rules' matches."""
    findings = secret_scan.find_secrets(read_documents(spark, data_dir))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _span_report(
        findings,
        F.col("secrets"),
        F.filter("secrets", lambda span: span["kind"].isin(kinds)),
        kinds,
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.round_trip(docs, bpe.compile_codec(docs, tokenizer)).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document by its most toxic window, holding out the labels for a quarter of the ids."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(toxicity.score_toxicity(docs, model), threshold)


def license_report(
    spark: SparkSession, data_dir: str, files: DataFrame | None = None
) -> DataFrame:
    """Report licenses per row of ``files`` (``path``, ``text``; default: the files table), keeping any ``doc_id``."""
    files = spark.read.parquet(f"{data_dir}/files.parquet") if files is None else files
    return scan_licenses(
        files, keep=[name for name in ("doc_id", "path") if name in files.columns]
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule results, with flags for failing the base policy and passing the standard policy."""
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality_rules.evaluate_rules(read_documents(spark, data_dir))
    verdicts = (~quality_rules.BASE_POLICY.keeps()).alias(
        "base_failed"
    ), quality_rules.STANDARD_POLICY.keeps().alias("kept")
    return results.select(
        *leading_cols,
        *verdicts,
        *(name for name in results.columns if name not in leading_cols),
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's total and exclusive rejections, with one row per policy and rule rather than per document."""
    return quality_rules.compute_rule_ablations(
        quality_rules.evaluate_rules(read_documents(spark, data_dir))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII as ``spans``, with counts and a digest of the spans in a standard format."""
    findings = pii.find_personal_data(
        read_documents(spark, data_dir), pii.fit_span_model()
    )
    return _span_report(
        findings,
        F.col("spans"),
        F.filter("spans", lambda span: span["strict"]),
        STRICT_KINDS,
    )


def contamination_report(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's words covered by a matching ``benchmark`` window, with a digest of the matched item ids."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(
        read_documents(spark, data_dir), benchmark, window
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(hit_words) AS bigint) AS n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Return each document's add-one unigram and Kneser-Ney log10 probabilities, holding out a seventh of the ids."""
    docs = select_exact_columns(read_documents(spark, data_dir), "doc_id", "text")
    model = kneser_ney.fit_language_model(docs.filter(~is_held_out(7)), order)
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality from its labelled neighbours, holding out the labels for a quarter of the ids."""
    docs = read_documents(spark, data_dir)
    voters = neighbour_voting.fit_voters(
        docs, _read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(
        neighbour_voting.score_by_neighbours(docs, voters), threshold
    )


def token_file_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write token ids to compressed shards and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    store = TokenStore.write(read_documents(spark, data_dir), output, tokenizer)
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(packed_ids) AS ids_crc32"
    )


def conversation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation errors of each row in ``conversations``, with its repair cost, audit trail and digest."""
    return repair_report(
        repair_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )


def manifest_report(
    spark: SparkSession,
    data_dir: str,
    copy: DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the documents' Merkle manifest and verify each row of ``copy`` (default: the documents) against it."""
    docs = read_documents(spark, data_dir)
    proof_digest = f"sha2(replace(array_join(proof, ''), '{merkle.SELF_MARKER}'), 256) AS proof_sha256"
    results = merkle.Manifest.build(docs, output).verify(docs if copy is None else copy)
    return results.selectExpr(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return select_exact_columns(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", label_col
    ).filter(~is_held_out(4))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "score",
        predicted,
        *scored.columns[2:],
    )


def _span_report(
    findings: DataFrame, spans: Column, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: Column) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans(spans).alias("spans")
    )
