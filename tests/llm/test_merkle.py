import pyarrow as pa
import pytest

from barloom.llm import jobs
from barloom.llm.merkle import MerkleLayout, Manifest, compute_root_from_proof
from tests.faults import stop_at_write
from tests.llm.merkle_by_hand import digest, hash_leaf, build_report
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    sort_rows,
    folder,
    table,
    with_conflicting_columns,
)

SCHEMA = table([]).schema


def generate_rows(counts_by_lang):
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    docs = table(
        [(i * 7919 % 10_007 - 50, f"Text {i}") for i in range(len(langs))]
    ).to_pylist()
    return [doc | {"lang": lang} for doc, lang in zip(docs, langs)]


def create_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)


def test_report_matches_reference_tree_on_edge_cases(spark, tmp_path):
    def tamper(row):
        return (
            row | {"text": "Forged for the test"}
            if row["doc_id"] in (3, 9001, 2**63 - 1)
            else row
        )

    docs = [*((i, f"Text {i**3}") for i in range(200)), *EDGE_CASE_DOCS]
    rows = table(docs).to_pylist()
    tampered_df = with_conflicting_columns(
        create_df(spark, [tamper(row) for row in rows]), "node", "tree", "id"
    )
    assert sort_rows(
        jobs.manifest_report(spark, folder(tmp_path, docs), tampered_df)
    ) == sort_rows(build_report(rows, tamper))


@pytest.mark.parametrize("height", [1, 2])
def test_proofs_are_independent_of_superblock_height(spark, height):
    counts_by_lang = {
        "en": 513,
        None: 64,
        "": 65,
        "é": 8,
        "Z": 9,
        "￿": 1,
        "😀": 2,
    } | dict.fromkeys("abcdefghij", 1)
    rows = generate_rows(counts_by_lang)
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "place", "size", "node", "_range"
    )
    proofs_df = (
        Manifest.build(docs_df, layout=MerkleLayout(height=height))
        .proofs()
        .withColumn("top", compute_root_from_proof("leaf", "proof"))
    )
    actual = [
        (*row[:4], digest("".join(row.proof).replace("*", "")), row.top, True)
        for row in proofs_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(build_report(rows))


def test_persisted_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    unchanged, changed, missing, moved, duplicated, added = generate_rows({"en": 6})
    root = Manifest.build(
        create_df(spark, [unchanged, changed, missing, moved, duplicated]), tmp_path
    ).root
    with stop_at_write("head"):
        Manifest.build(create_df(spark, [added]), tmp_path)
    manifest = Manifest(spark, tmp_path)
    unlisted_rows = [
        changed | {"text": None},
        moved | {"lang": "de"},
        duplicated,
        added,
    ]
    tampered_df = create_df(spark, [unchanged, duplicated, *unlisted_rows])
    actual = {
        row.doc_id: (row.verified, row.folded_root is None)
        for row in manifest.verify(tampered_df).collect()
    }
    expected = [
        (unchanged, True),
        (changed, False),
        (missing, False),
        (moved, False),
        (duplicated, True),
    ]
    assert manifest.root == root and actual == {
        row["doc_id"]: (verified, row is missing) for row, verified in expected
    }
    assert sort_rows(manifest.unlisted(tampered_df)) == sort_rows(
        (row["doc_id"], hash_leaf(row)) for row in unlisted_rows
    )


def test_rejects_proofs_that_omit_the_leaf_or_are_malformed(spark):
    left, leaf, right, unrelated_leaf = map(digest, "abcd")
    root = digest(left + leaf + right)
    # Only the first proof is valid; the rest are deliberately forged.
    cases = [
        (leaf, [f"{left}*{right}"]),
        (unrelated_leaf, [left + leaf + right]),
        (leaf[1:], [f"{left}{leaf[0]}*{right}"]),
    ]
    cases += [
        (leaf, [f"{left}**"]),
        (leaf, [f"{left}*{right}\n"]),
        (leaf, [None]),
        (leaf, None),
        (None, ["*"]),
    ]
    roots_df = spark.createDataFrame(cases, "leaf string, proof array<string>").select(
        compute_root_from_proof("leaf", "proof")
    )
    assert [computed_root for (computed_root,) in roots_df.collect()] == [
        root,
        *[None] * 7,
    ]


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    [row] = generate_rows({None: 1})
    assert sort_rows(Manifest.build(create_df(spark, [row])).proofs()) == [
        (row["doc_id"], *[hash_leaf(row)] * 3, [])
    ]
    empty_manifest = Manifest.build(create_df(spark, []))
    assert (
        empty_manifest.root is None
        and empty_manifest.verify(create_df(spark, [row])).count() == 0
    )
