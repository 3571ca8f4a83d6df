"""From raw documents to token ids: quality rules, near duplicates, benchmark passages, secrets and BPE.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Columns outside the
``documents`` schema are dropped regardless of name. Every stage processes texts without truncation, treats rows with
null or duplicate ids as separate documents, preserves nulls in other columns, and returns no rows for empty input.
"""

import argparse
import hashlib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import bpe, quality_rules, secret_scan
from barloom.llm.corpus import DOCUMENT_COLUMNS, read_documents, releasing_shuffles
from barloom.llm.decontamination import find_contamination
from barloom.llm.jaccard_join import drop_near_duplicates
from barloom.llm.shingles import SimilarityConfig
from barloom.session import get_session, resolve_output_dir
from barloom.sources.tables import BatchFolder

POLICY = quality_rules.STANDARD_POLICY
SIMILARITY = SimilarityConfig(words=5, percent=80)
BENCHMARK_WINDOW = 10
SECRET_RULES = secret_scan.RULES


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the standard quality policy. Null and empty texts are dropped; duplicate rows get the same result."""
    return (
        quality_rules.evaluate_rules(docs, DOCUMENT_COLUMNS)
        .filter(POLICY.keeps())
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping the lowest id. Texts with no words are kept."""
    return drop_near_duplicates(docs, DOCUMENT_COLUMNS, SIMILARITY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Null and empty texts are kept."""
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    contamination_df = find_contamination(
        docs, benchmark_df, BENCHMARK_WINDOW, keep=DOCUMENT_COLUMNS
    )
    return contamination_df.filter("size(hit_words) = 0").select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    scanned_df = secret_scan.find_secrets(docs, SECRET_RULES, keep=DOCUMENT_COLUMNS)
    return scanned_df.withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    encoded_df = bpe.encode(
        docs,
        bpe.compile_codec(docs),
        [name for name in DOCUMENT_COLUMNS if name != "text"],
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, each written as Parquet under ``output`` or ``spark.checkpoint.dir``.

    Given the ``output`` of a stopped run, it goes on after the last finished stage. If the files of ``documents`` or
    ``benchmark``, a stage's settings or the tokenizer have changed since, it starts afresh beside the old results.
    """
    checkpoints = BatchFolder(
        spark, resolve_output_dir(spark, output, "corpus-pipeline")
    )
    docs = read_documents(spark, sf_dir)
    fingerprint = _fingerprint_inputs(spark, sf_dir)
    for name, stage in STAGES:
        batch_id = f"{name}-{fingerprint}"
        if checkpoints.find(batch_id) is None:
            writer = (
                stage(spark, docs, sf_dir)
                .write.format("parquet")
                .option("compression", "zstd")
            )
            with releasing_shuffles(spark):
                checkpoints.commit(writer, batch_id)
        docs = spark.read.parquet(checkpoints.find(batch_id).path)
    return docs


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Hash the settings, the tokenizer file, and the paths, sizes and modification times of the input files."""
    settings = repr(
        (POLICY, quality_rules.RULES, SIMILARITY, BENCHMARK_WINDOW, SECRET_RULES)
    )
    config_hash = hashlib.sha256(
        settings.encode() + Path(bpe.default_tokenizer_path()).read_bytes()
    ).hexdigest()
    cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    docs, items = (
        spark.read.parquet(f"{sf_dir}/{name}.parquet").select(cols)
        for name in ("documents", "benchmark")
    )
    files_df = docs.union(items).distinct().withColumn("recipe", F.lit(config_hash))
    return (
        files_df.agg(F.hex(F.bit_xor(F.xxhash64(*files_df.columns)))).first()[0]
        or "empty"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where the stages write; give it again to resume a run",
    )
    args = parser.parse_args(argv)
    spark = get_session()
    run(spark, args.data, args.output)
    checkpoints = BatchFolder(spark, args.output)
    fingerprint = _fingerprint_inputs(spark, args.data)
    for name, _ in STAGES:
        path = checkpoints.find(f"{name}-{fingerprint}").path
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
