"""Exact Jaccard self-join on word shingles using vertical partitioning (based on FS-Join, Rong et al., 2017).

The global shingle ordering is partitioned into fragments, and each set is split into one segment per fragment.
Overlaps are computed per fragment and then summed per pair. Candidate pairs must share a prefix shingle and pass the
positional and parity sketch filters; none of these filters produces false negatives.

Text is split on ASCII whitespace, and only A-Z is lowercased. Shingles are compared by 58-bit hash. Exact duplicates
map to a single node. A text with no words has an empty shingle set and matches nothing, not even its duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm import tiles
from barloom.llm.corpus import (
    select_exact_columns,
    checkpoint_rows,
    unpack_passthrough,
    pack_passthrough,
)
from barloom.llm.graphs import connected_components
from barloom.llm.shingles import (
    SKETCH_WORDS,
    SimilarityConfig,
    build_ordered_sets,
    text_digest,
)
from barloom.operators.relational import (
    aggregate,
    fan_out_join,
    first_per_key,
    hint_shuffle_join,
    with_aggregates,
)
from barloom.session import get_task_count

BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the join: ``members`` maps rows to text digests, and ``sets`` holds the shingle sets."""

    similarity: SimilarityConfig
    members: DataFrame
    sets: DataFrame
    tile_texts: int = tiles.TEXTS_PER_TILE

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig,
        block_bytes: int = BLOCK_BYTES,
    ) -> "JaccardJoin":
        """Build and checkpoint the ordered, segmented shingle sets, in blocks of about ``block_bytes`` of text."""
        docs = select_exact_columns(docs, "doc_id", "text")
        doc_digests = docs.select(
            "doc_id",
            text_digest().alias("digest"),
            F.octet_length("text").alias("bytes"),
        )
        members = checkpoint_rows(doc_digests, "text-members")
        sets = build_ordered_sets(
            docs, similarity, members.agg(F.sum("bytes")).first()[0] or 0, block_bytes
        )
        indexed_sets = checkpoint_rows(
            sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
        )
        return cls(similarity, members.drop("bytes"), indexed_sets)

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts: ``left_id``, ``right_id``, ``overlap`` and ``jaccard``.

        Each text is identified by its smallest id, the ``representative_id`` of :meth:`components`. The number of
        pairs is quadratic in the size of a near-duplicate cluster; :meth:`components` avoids enumerating them.
        """
        links = self._all_links
        for side in "ab":
            node_ids = self._texts().selectExpr(
                f"node AS {side}", f"representative_id AS {side}_id"
            )
            links = fan_out_join(links, node_ids, [side], ["a", "b"])
        return links.selectExpr(
            "IF(b_id < a_id OR a_id IS NULL, b_id, a_id) AS left_id",
            "IF(b_id < a_id OR a_id IS NULL, a_id, b_id) AS right_id",
            "overlap",
            "overlap / (sizes - overlap) AS jaccard",
        )

    def link_counts(self) -> DataFrame:
        """Return one row per document: ``doc_id`` and ``n_links``, the number of other documents it matches."""
        copy_counts = self._texts().selectExpr("node AS other", "n_copies")
        edges = self._all_links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        degrees = aggregate(
            fan_out_join(edges, copy_counts, ["other"], ["node"]),
            ["node"],
            "sum(n_copies) AS n_near",
        )
        counts = self._texts().join(hint_shuffle_join(degrees), "node", "left")
        return fan_out_join(self.members, counts, ["digest"], ["doc_id"]).selectExpr(
            "doc_id", "IF(size = 0, 0, n_copies - 1 + coalesce(n_near, 0)) AS n_links"
        )

    def components(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id``.

        ``component_id`` is the smallest id in the document's connected component, and ``representative_id`` is the
        smallest among its exact duplicates, including itself. Rows with a null id match normally but never supply a
        group's id. Rows that share an id remain separate documents, texts are never truncated, and empty input
        returns no rows.
        """
        return fan_out_join(
            self.members, self.groups(), ["digest"], ["doc_id"]
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "IF(size = 0, doc_id, component_id) AS component_id",
            "IF(size = 0, doc_id, representative_id) AS representative_id",
        )

    def groups(self) -> DataFrame:
        """Return one row per distinct text with its ``component_id``; ``leads`` flags each component's leader."""
        texts = self._texts().join(hint_shuffle_join(self._roots()), "node", "left")
        texts = checkpoint_rows(
            texts.withColumn("root", F.coalesce("root", "node")), "text-groups"
        )
        leader_expr = "min(struct(representative_id IS NULL, representative_id AS id, digest)) AS leader"
        return with_aggregates(texts, ["root"], ["node"], leader_expr).selectExpr(
            "digest",
            "size",
            "representative_id",
            "leader.id AS component_id",
            "digest = leader.digest AS leads",
        )

    def _texts(self) -> DataFrame:
        digest_stats = aggregate(
            self.members,
            ["digest"],
            "min(doc_id) AS representative_id",
            "count(*) AS n_copies",
        )
        return self.sets.select("digest", "node", "size").join(
            hint_shuffle_join(digest_stats), "digest"
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        return self._links(
            self._remaining_pairs(
                self._postings().selectExpr("*", "text.node root", "-1L largest")
            )
        )

    def _roots(self) -> DataFrame:
        """Compute the connected components of the similarity graph, skipping pairs that are already connected.

        The first pass compares each text in a posting list with the list's most central text, which connects a
        near-duplicate cluster in linear time. The second pass compares texts outside the list's largest component
        with all their candidates in other components. Every edge between two components has such a text as an
        endpoint, so none is missed.
        """
        roots = connected_components(self._links(self._central_pairs(self._postings())))
        links = self._links(
            self._remaining_pairs(_filter_unresolved_postings(self._postings(roots)))
        )
        if links.isEmpty():
            return roots
        return connected_components(links.select("a", "b").union(roots))

    def _postings(self, roots: DataFrame | None = None) -> DataFrame:
        """Return one row per prefix shingle of each ``text``; ``rest`` counts this shingle and those after it."""
        sets = self.sets.filter("size(prefix) > 0")
        if roots is not None:
            sets = sets.join(hint_shuffle_join(roots), "node", "left").withColumn(
                "root", F.coalesce("root", "node")
            )
        return sets.selectExpr(
            "*", "posexplode(prefix) AS (place, shingle)"
        ).selectExpr(
            "shingle",
            "struct(node, size, size - private - place AS rest, private, sketch) AS text",
            *(() if roots is None else ("root",)),
        )

    def _central_pairs(self, postings: DataFrame) -> DataFrame:
        centre_expr = "min_by(text, struct(text.size - text.rest, -text.size, text.node)) AS other"
        return self._plausible(
            with_aggregates(postings, ["shingle"], ["text.node"], centre_expr)
        )

    def _remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs, joining short posting lists row by row and tiling long ones.

        Tiling and merging need many shuffles, so the cost of the long lists is measured first; the choice of plan
        does not affect recall. Long lists are merged when their total work exceeds one tile pair per task. Otherwise,
        they are tiled only if a single list has more pairs than a pair of double-size tiles.
        """
        percent = self.similarity.percent
        tile_work = self.tile_texts**2
        classified = tiles.classify_postings(postings, percent)
        hot_keys = checkpoint_rows(
            tiles.count_candidate_pairs(classified).filter(f"work > {tile_work // 8}"),
            "long-shingles",
        )
        total_work, max_work = hot_keys.selectExpr(
            "nvl(sum(work), 0)", "nvl(max(work), 0)"
        ).first()
        should_merge = total_work > tile_work * get_task_count(postings.sparkSession)
        if not should_merge and max_work <= (2 * self.tile_texts) ** 2:
            return self._plausible(self._meetings(postings))
        long_lists = checkpoint_rows(
            classified.join(hint_shuffle_join(hot_keys), "shingle", "semi"),
            "hot-postings",
        )
        short_lists = postings.join(hint_shuffle_join(hot_keys), "shingle", "anti")
        if should_merge:
            long_lists, families = tiles.merge_posting_lists(long_lists, percent)
            # Texts in a merged list are all compared within that list, so treat them as one component from here on.
            regrouped = short_lists.withColumn("node", F.col("text.node")).join(
                hint_shuffle_join(families), "node", "left"
            )
            short_lists = _filter_unresolved_postings(
                regrouped.selectExpr("shingle", "text", "nvl(family, root) AS root")
            )
        row_pairs = self._plausible(self._meetings(short_lists))
        return row_pairs.union(
            tiles.generate_candidate_pairs(
                tiles.build_tile_pairs(long_lists, self.tile_texts), percent
            )
        )

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Pair each text outside a posting list's largest component with texts in other components, once per list.

        Each list is bucketed by ``size`` and ``rest``, so the number of buckets does not grow with the list. A text
        is joined only to buckets that pass the positional filter, which avoids pairing the many texts in a long list
        that cannot match.
        """
        others = postings.selectExpr(
            "shingle", "text.size", "text.rest", "text AS other", "root AS other_root"
        )
        buckets = others.select("shingle", "size", "rest").distinct()
        can_match = self._enough("least(text.rest, rest)", "text.size + size")
        probes = (
            postings.filter("root != largest")
            .join(hint_shuffle_join(buckets), "shingle")
            .filter(can_match)
        )
        pairs = probes.join(hint_shuffle_join(others), ["shingle", "size", "rest"])
        return pairs.filter("other_root = largest OR root < other_root")

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Keep the (``text``, ``other``) pairs that pass the positional and sketch filters."""
        size_sum = "text.size + other.size"
        hamming = " + ".join(
            f"bit_count(text.sketch[{word}] ^ other.sketch[{word}])"
            for word in range(SKETCH_WORDS)
        )
        max_overlap = f"least(text.rest, other.rest, ({size_sum} - text.private - other.private - ({hamming})) DIV 2)"
        return pairs.filter(
            f"text.node != other.node AND {self._enough(max_overlap, size_sum)}"
        ).selectExpr(
            "least(text.node, other.node) AS a",
            "greatest(text.node, other.node) AS b",
            f"{size_sum} AS sizes",
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""
        endpoints = checkpoint_rows(pairs.distinct(), "candidate-pairs").selectExpr(
            "*", "explode(array(a, b)) AS node"
        )
        sets = self.sets.filter("size(segments) > 0").select("node", "segments")
        segments = fan_out_join(endpoints, sets, ["node"], ["a", "b"]).selectExpr(
            "a", "b", "sizes", "inline(segments)"
        )
        sides = aggregate(
            segments, ["a", "b", "sizes", "fragment"], "collect_list(shingles) AS sides"
        )
        partial = sides.filter("size(sides) = 2").selectExpr(
            "*", "size(array_intersect(sides[0], sides[1])) AS shared"
        )
        overlaps = aggregate(partial, ["a", "b", "sizes"], "sum(shared) AS overlap")
        return checkpoint_rows(
            overlaps.filter(self._enough("overlap", "sizes")), "links"
        )

    def _enough(self, overlap: str, size_sum: str) -> str:
        return f"100 * ({overlap}) >= {self.similarity.percent} * ({size_sum} - ({overlap}))"


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep the posting lists that span multiple components, adding the root of each list's ``largest`` component."""
    root_counts = aggregate(postings, ["shingle", "root"], "count(*) AS n")
    unresolved = aggregate(
        root_counts,
        ["shingle"],
        "max_by(root, struct(n, root)) AS largest",
        "count(*) AS n_roots",
    )
    unresolved = checkpoint_rows(
        unresolved.filter("n_roots > 1").drop("n_roots"), "mixed-lists"
    )
    return checkpoint_rows(
        postings.join(hint_shuffle_join(unresolved), "shingle"), "unsettled"
    )


def drop_near_duplicates(
    docs: DataFrame,
    keep: Sequence[str],
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Deduplicate to one document per connected component and return its ``keep`` columns.

    Selects the smallest id (nulls last), breaking ties by content. Duplicate rows are reduced to one. Documents with
    no words match nothing, so they are all retained.
    """
    groups = JaccardJoin.of(docs, similarity).groups()
    rows = pack_passthrough(docs, keep, "doc_id", "text")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    non_blank = rows.filter(has_words).select(
        "kept", "doc_id", text_digest().alias("digest")
    )
    deduplicated = first_per_key(
        non_blank, ["digest"], "doc_id NULLS LAST, xxhash64(kept)"
    )
    leaders = deduplicated.join(
        hint_shuffle_join(groups.filter("leads")), "digest", "semi"
    )
    return unpack_passthrough(leaders).union(
        unpack_passthrough(rows.filter(~has_words))
    )
