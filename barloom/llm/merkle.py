"""A Merkle manifest of a corpus: a root hash that commits to every row, with an inclusion proof for each.

A row's leaf is the SHA-256 of its fields, each encoded as ``-`` if null, or else as its UTF-8 length, ``:`` and its
value. The leaves of a group, such as a language, are sorted by id and hashed level by level, eight siblings at a time,
into the group's subroot. The subroots are sorted by group (null first, then by UTF-8 bytes) and hashed into the root
in the same way. Digests are lowercase hex strings.

The tree is partitioned into superblocks of a few levels, and the roots of one tier of superblocks are the nodes of the
next. Only those nodes are stored. Proofs are built top-down: a superblock's nodes are cogrouped with the single row
that holds the proof of its root (the outer proof). The task rebuilds the intermediate levels, appends the outer proof,
and recomputes the root from each leaf. A task therefore handles one superblock at a time regardless of group size,
and proofs are never shuffled per leaf.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.corpus import select_exact_columns, releasing_shuffles, checkpoint_rows
from barloom.llm.ordering import with_group_index
from barloom.operators.relational import (
    aggregate,
    fan_out_join,
    repartition_and_group,
    repartition_and_cogroup,
    hint_shuffle_join,
)
from barloom.session import resolve_output_dir, get_task_count
from barloom.sources.tables import BatchFolder, Table

_ROWS_PER_RANGE = 1 << 19
# A proof has one entry per level: the concatenated sibling hashes, with this marker in place of the node being proved.
SELF_MARKER = "*"
_PROOF_LEVEL_PATTERN = rf"\A(?:[0-9a-f]{{64}})*+[{SELF_MARKER}](?:[0-9a-f]{{64}})*+\z"
_NODE_SCHEMA = "tree string, place long, size long, node string"
_OUTER_PROOF_SCHEMA = (
    "tree string, block long, proof string, subroot string, root string"
)
_LEAF_PROOF_SCHEMA = "doc_id string, leaf string, subroot string, root string, proof string, folded_root string"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree settings: the leaf ``fields``, the ``group`` column, the children per node, and the levels per superblock.

    ``height`` only affects how the work is partitioned, not the digests.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 8
    height: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.height < 1:
            raise ValueError(
                "a run has at least two nodes, and a superblock at least one level"
            )

    @property
    def span(self) -> int:
        return self.arity**self.height

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, its leaf hash as ``node``, and a ``tree`` key that sorts in group order."""
        values = (F.col(name).cast("string") for name in self.fields)
        encoded = [
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        ]
        return select_exact_columns(docs, "doc_id", self.group, *self.fields).select(
            F.coalesce(
                F.concat(F.lit("+"), F.hex(F.col(self.group).cast("string"))), F.lit("")
            ).alias("tree"),
            "doc_id",
            F.sha2(F.concat(*encoded), 256).alias("node"),
        )

    def levels(self, nodes: pd.DataFrame) -> list[list[str]]:
        """Build a superblock's levels bottom-up. A node without siblings is hashed unless it is the whole level."""
        levels = [nodes["node"].tolist()]
        width = int(nodes["size"].iloc[0])
        while width > 1 and len(levels) <= self.height:
            levels.append(
                [
                    _sha256_hex("".join(siblings))
                    for siblings in batched(levels[-1], self.arity)
                ]
            )
            width = -(-width // self.arity)
        return levels

    def proofs(self, nodes: pd.DataFrame, outer_proof: str) -> list[str]:
        """Build each node's proof from the proof of the superblock's root. Each level is followed by a space."""
        proofs = [outer_proof]
        for level in reversed(self.levels(nodes)[:-1]):
            proofs = [
                "".join(
                    [*siblings[:i], SELF_MARKER, *siblings[i + 1 :], " ", parent_proof]
                )
                for siblings, parent_proof in zip(
                    batched(level, self.arity), proofs, strict=True
                )
                for i in range(len(siblings))
            ]
        return proofs


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its proof, so that a row can be verified without the manifest.

    The result is null unless every level consists of complete digests and exactly one marker, because a level without
    the marker would validate any leaf.
    """

    def hash_parent(node: Column, level: Column) -> Column:
        return F.when(
            level.rlike(_PROOF_LEVEL_PATTERN),
            F.sha2(F.replace(level, F.lit(SELF_MARKER), node), 256),
        )

    return F.aggregate(
        proof, F.col(leaf) if isinstance(leaf, str) else leaf, hash_parent
    )


class Manifest:
    """A manifest stored in ``folder``, with its ``root`` (``None`` for an empty corpus) and its ``layout``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        head = Table(spark, f"{folder}/head").read().first().asDict()
        self.root = head.pop("root")
        self._n_group_tiers = head.pop("n_group_tiers")
        self._tiers = [
            spark.read.parquet(f"{folder}/tiers/{name}") for name in head.pop("tiers")
        ]
        self.layout = MerkleLayout(**head)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        layout: MerkleLayout = MerkleLayout(),
    ) -> "Manifest":
        """Hash all rows and write the tree to ``folder`` or a new shared one. Texts are read once and never shuffled.

        Any field may be null, and a null text hashes differently from an empty one. Null ids sort first in their
        group, rows with the same id are ordered by leaf hash, and each duplicate row gets its own leaf. Texts are never
        truncated, and other columns are ignored. The ``head`` table is written last, so an interrupted build leaves
        the manifest unchanged.
        """
        spark = docs.sparkSession
        folder = resolve_output_dir(spark, folder, "manifest")
        batches = BatchFolder(spark, f"{folder}/tiers")
        tiers = []

        def write_tier(nodes: DataFrame) -> DataFrame:
            with releasing_shuffles(spark):
                path = batches.commit(
                    nodes.write.format("parquet").option("compression", "zstd")
                )
            tiers.append(path.removeprefix(f"{batches.path}/"))
            return spark.read.schema(nodes.schema).parquet(path)

        def reduce_to_roots(unsorted_df: DataFrame, sort_cols: list[str]) -> DataFrame:
            """Reduce each tree to its root, writing the intermediate tiers."""
            count = unsorted_df.count()
            n_ranges = max(get_task_count(spark), math.ceil(count / _ROWS_PER_RANGE))
            nodes = _compute_block_roots(
                write_tier(with_group_index(unsorted_df, "tree", sort_cols, n_ranges)),
                layout,
            )
            while (count := math.ceil(count / layout.span)) > 1:
                nodes = _compute_block_roots(
                    write_tier(
                        nodes.selectExpr("*", "tree AS below", "place AS below_block")
                    ),
                    layout,
                )
            return nodes

        subroots = reduce_to_roots(
            checkpoint_rows(layout.leaves(docs), "leaves"), ["doc_id", "node"]
        )
        n_group_tiers = len(tiers)
        top_nodes = subroots.selectExpr(
            "'root' AS tree", "node", "tree AS below", "0L AS below_block"
        )
        root = reduce_to_roots(checkpoint_rows(top_nodes, "subroots"), ["below"]).agg(
            F.max("node").alias("root")
        )
        metadata = asdict(layout) | {
            "fields": list(layout.fields),
            "tiers": tiers,
            "n_group_tiers": n_group_tiers,
        }
        Table(spark, f"{folder}/head").replace(
            root.withColumns({name: F.lit(value) for name, value in metadata.items()})
        )
        return cls(spark, folder)

    def proofs(self) -> DataFrame:
        """Return one row per leaf with ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        The proof can be passed to :func:`compute_root_from_proof`.
        """
        return self._folded(
            self._tiers[0].selectExpr("*", "string(NULL) AS shown")
        ).drop("folded_root")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus, returning :meth:`proofs` plus ``folded_root`` and ``verified``.

        ``folded_root`` is recomputed from the manifest's leaf if the copy contains it, and otherwise from the smallest
        leaf among the copy's rows with that id. It is null if there are no such rows. ``verified`` is true if it equals
        the root. Use :meth:`unlisted` to find extra rows in the copy.
        """
        actual_leaves = checkpoint_rows(
            self.layout.leaves(docs).selectExpr("struct(doc_id) AS id", "node"),
            "shown-leaves",
        )
        expected_leaves = self._tiers[0].selectExpr("*", "struct(doc_id) AS id")
        # Ids are almost always unique, so only ids with several distinct leaves are also joined on the leaf hash.
        by_id = aggregate(
            actual_leaves,
            ["id"],
            "min(node) AS first",
            "min(node) != max(node) AS has_others",
        )
        joined = expected_leaves.join(hint_shuffle_join(by_id), "id", "left")
        distinct_leaves = actual_leaves.selectExpr("node", "node AS same").distinct()
        ambiguous = fan_out_join(
            joined.where("has_others"),
            distinct_leaves,
            ["node"],
            ["tree", "place"],
            "left",
        )
        matched = joined.where("has_others IS NOT TRUE").unionByName(
            ambiguous, allowMissingColumns=True
        )
        recomputed = self._folded(
            matched.selectExpr(*self._tiers[0].columns, "nvl(same, first) AS shown")
        )
        return recomputed.selectExpr("*", "folded_root <=> root AS verified")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of rows not in the manifest: additions, changes and extra duplicates."""
        columns = "doc_id", "node AS leaf"
        return (
            self.layout.leaves(docs)
            .selectExpr(*columns)
            .exceptAll(self._tiers[0].selectExpr(*columns))
        )

    def _folded(self, leaves: DataFrame) -> DataFrame:
        layout = self.layout

        def build_leaf_proofs(
            nodes: pd.DataFrame, outer_proofs: pd.DataFrame
        ) -> pd.DataFrame:
            if nodes.empty:
                return pd.DataFrame()
            nodes = nodes.sort_values("place")
            parent = outer_proofs.iloc[0]
            proofs = layout.proofs(nodes, parent["proof"])
            roots = []
            for node, proof in zip(nodes["shown"], proofs):
                for level in proof.split() if pd.notna(node) else ():
                    node = _sha256_hex(level.replace(SELF_MARKER, node))
                roots.append(node)
            leaf_rows = nodes[["doc_id", "node"]].rename(columns={"node": "leaf"})
            return leaf_rows.assign(
                subroot=parent["subroot"],
                root=parent["root"],
                proof=proofs,
                folded_root=roots,
            )

        # Cast ids to strings so that pandas preserves them exactly, even when the column contains nulls.
        block_leaves = _with_block(
            leaves.withColumn("doc_id", F.col("doc_id").cast("string")), layout
        )
        leaf_proofs = repartition_and_cogroup(
            block_leaves, self._outer_proofs(), ["tree", "block"]
        ).applyInPandas(build_leaf_proofs, _LEAF_PROOF_SCHEMA)
        original_id = F.col("doc_id").cast(leaves.schema["doc_id"].dataType)
        return leaf_proofs.withColumns(
            {"doc_id": original_id, "proof": F.array_remove(F.split("proof", " "), "")}
        )

    def _outer_proofs(self) -> DataFrame:
        """Return the proof of each leaf superblock's root, propagated down one tier at a time."""
        layout = self.layout

        def propagate_proofs(
            nodes: pd.DataFrame, outer_proofs: pd.DataFrame
        ) -> pd.DataFrame:
            if nodes.empty:
                return pd.DataFrame()
            nodes = nodes.sort_values("place")
            parent = outer_proofs.iloc[0]
            children = pd.DataFrame(
                {"tree": nodes["below"], "block": nodes["below_block"]}
            )
            subroot = nodes["node"].where(nodes["is_subroot"], parent["subroot"])
            return children.assign(
                proof=layout.proofs(nodes, parent["proof"]),
                subroot=subroot,
                root=parent["root"],
            )

        outer_proofs = (
            self._tiers[0]
            .sparkSession.range(1, numPartitions=1)
            .withColumnRenamed("id", "block")
        )
        root_row = {"tree": "root", "proof": "", "subroot": None, "root": self.root}
        outer_proofs = outer_proofs.withColumns(
            {name: F.lit(value).cast("string") for name, value in root_row.items()}
        )
        for tier_index in range(len(self._tiers) - 1, 0, -1):
            is_subroot = F.lit(tier_index == self._n_group_tiers)
            nodes = _with_block(self._tiers[tier_index], layout).withColumn(
                "is_subroot", is_subroot
            )
            outer_proofs = repartition_and_cogroup(
                nodes, outer_proofs, ["tree", "block"]
            ).applyInPandas(propagate_proofs, _OUTER_PROOF_SCHEMA)
        return outer_proofs


def _with_block(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    return nodes.selectExpr("*", f"place DIV {layout.span} AS block")


def _compute_block_roots(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    def compute_root(block: pd.DataFrame) -> pd.DataFrame:
        first, [root] = block.iloc[0], layout.levels(block.sort_values("place"))[-1]
        size = -(-first["size"] // layout.span)
        return pd.DataFrame(
            [
                {
                    "tree": first["tree"],
                    "place": first["block"],
                    "size": size,
                    "node": root,
                }
            ]
        )

    block_nodes = _with_block(nodes.select("tree", "place", "size", "node"), layout)
    return repartition_and_group(block_nodes, ["tree", "block"]).applyInPandas(
        compute_root, _NODE_SCHEMA
    )
