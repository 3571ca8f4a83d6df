"""Tiled candidate pair generation for long prefix posting lists, with a bounded number of pairs per task.

A row-level self-join would generate all pairs of a list under one join key, causing skew that shows only in the
output. Instead, each list is sorted by set size and split into tiles, and each size-compatible pair of tiles is a
small, independent unit of work. Heavily overlapping lists, such as those from templated documents, are merged first
so that a pair is compared once rather than once per list.

A posting's ``kind`` holds two bit flags, and a candidate pair needs each flag set on at least one of its texts.
``_OUTSIDER`` is set if the text is outside the list's largest connected component. ``_EARLY`` is set if enough
shingles remain for it to match a text of the same size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.arrow import to_matrix
from barloom.llm.corpus import checkpoint_rows
from barloom.llm.graphs import connected_components
from barloom.operators.relational import aggregate, fan_out_join, hint_shuffle_join
from barloom.session import get_task_count

TEXTS_PER_TILE = 512

_OUTSIDER, _EARLY, _BOTH = 1, 2, 3
_TILE_PAIRS_PER_TASK = 256


def classify_postings(postings: DataFrame, threshold_pct: int) -> DataFrame:
    """Add the ``kind`` flags and ``reach``, the largest set size a text can match with ``rest`` shingles remaining."""
    with_reach = postings.selectExpr(
        "*",
        f"{100 + threshold_pct} * text.rest DIV {threshold_pct} - text.size AS reach",
    )
    kind_sql = (
        f"IF(root != largest, {_OUTSIDER}, 0) + IF(reach >= text.size, {_EARLY}, 0)"
    )
    return with_reach.selectExpr("*", f"{kind_sql} AS kind")


def count_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Count the pairs with compatible ``kind`` flags in each posting list, returning the count as ``work``."""
    n_both, n_early, n_outside = (
        f"double(count_if(kind = {kind}))" for kind in (_BOTH, _EARLY, _OUTSIDER)
    )
    return aggregate(
        postings,
        ["shingle"],
        f"{n_both} * (count(*) - ({n_both} + 1) / 2) + {n_early} * {n_outside} AS work",
    )


def merge_posting_lists(
    hot_postings: DataFrame, threshold_pct: int
) -> tuple[DataFrame, DataFrame]:
    """Merge each cluster (``family``) of overlapping long posting lists, unless that would increase the pair count.

    Returns the resulting postings, and the ``node`` and ``family`` of every text in a merged list. Merging may
    introduce new candidate pairs but never drops one.
    """
    min_nodes = aggregate(hot_postings, ["shingle"], "min(text.node) AS b")
    components = connected_components(
        fan_out_join(hot_postings, min_nodes, ["shingle"], ["text.node"]).selectExpr(
            "text.node AS a", "b"
        )
    )
    labeled_lists = min_nodes.join(
        hint_shuffle_join(components.selectExpr("node AS b", "root AS family")),
        "b",
        "left",
    )
    # Shingle keys are non-negative, so negative IDs for merged lists cannot collide with them.
    families = checkpoint_rows(
        labeled_lists.selectExpr("shingle", "-1 - nvl(family, b) AS family"),
        "list-families",
    )
    family_postings = fan_out_join(hot_postings, families, ["shingle"], ["text.node"])

    # A merged list replaces all lists of its texts, so reset `rest` to each text's full count of non-private shingles.
    updated_text = F.col("text").withField("rest", F.expr("text.size - text.private"))
    members = aggregate(
        family_postings, ["family", "text.node", "root"], "first(text) AS text"
    ).withColumn("text", updated_text)
    component_sizes = aggregate(members, ["family", "root"], "count(*) AS n")
    largest_components = aggregate(
        component_sizes, ["family"], "max_by(root, struct(n, root)) AS largest"
    )
    merge_candidates = fan_out_join(
        members, largest_components, ["family"], ["node"]
    ).selectExpr("*", "family AS shingle")
    merge_candidates = checkpoint_rows(
        classify_postings(merge_candidates, threshold_pct), "united-lists"
    )

    unmerged_costs = aggregate(
        count_candidate_pairs(hot_postings).join(
            hint_shuffle_join(families), "shingle"
        ),
        ["family"],
        "sum(work) AS work_apart",
    )
    costs = (
        count_candidate_pairs(merge_candidates)
        .withColumnRenamed("shingle", "family")
        .join(hint_shuffle_join(unmerged_costs), "family")
    )
    families_to_merge = hint_shuffle_join(
        checkpoint_rows(
            costs.filter("work <= work_apart").select("family"), "merged-families"
        )
    )
    merged = merge_candidates.join(families_to_merge, "family", "semi")
    postings = (
        family_postings.join(families_to_merge, "family", "anti")
        .select(*hot_postings.columns)
        .union(merged.select(*hot_postings.columns))
    )
    return checkpoint_rows(postings, "long-lists"), merged.select("node", "family")


def build_tile_pairs(postings: DataFrame, texts_per_tile: int) -> DataFrame:
    """Return one row per tile pair that may contain a match: ``texts``, ``others`` and ``same`` (a self-pair flag)."""
    with_size = postings.selectExpr("*", "text.size")
    offset_sql = "sum(n) OVER (PARTITION BY shingle, kind ORDER BY size) - n AS before"
    size_buckets = aggregate(
        with_size, ["shingle", "kind", "size"], "count(*) AS n"
    ).selectExpr("*", offset_sql)
    tiled_postings = fan_out_join(
        with_size, size_buckets, ["shingle", "kind", "size"], ["text.node"]
    ).selectExpr(
        "*", f"(before + pmod(xxhash64(text.node), n)) DIV {texts_per_tile} AS tile"
    )
    tile_key = ["shingle", "kind", "tile"]
    agg_exprs = (
        "min(size) AS smallest",
        "max(reach) AS reach",
        "collect_list(struct(text.*, root)) AS texts",
    )
    tiles = checkpoint_rows(aggregate(tiled_postings, tile_key, *agg_exprs), "tiles")

    tile_metadata = tiles.drop("texts")
    right_tiles = tile_metadata.toDF(
        "shingle", *(f"other_{name}" for name in tile_metadata.columns[1:])
    )
    other_kind_sql = f"explode(IF(kind = {_BOTH}, sequence(0, {_BOTH}), array({_OUTSIDER}))) AS other_kind"
    left_tiles = tile_metadata.filter(f"kind >= {_EARLY}").selectExpr(
        "*", other_kind_sql
    )
    pair_filter = "smallest <= other_reach AND other_smallest <= reach AND (kind != other_kind OR tile <= other_tile)"
    pairs = checkpoint_rows(
        fan_out_join(
            left_tiles, right_tiles, ["shingle", "other_kind"], ["tile"]
        ).filter(pair_filter),
        "tile-pairs",
    )

    right_key = ["shingle", "other_kind", "other_tile"]
    with_left_texts = pairs.join(
        hint_shuffle_join(tiles.select(*tile_key, "texts")), tile_key
    )
    with_both_texts = with_left_texts.join(
        hint_shuffle_join(tiles.select(*tile_key, "texts").toDF(*right_key, "others")),
        right_key,
    )
    n_tasks = max(
        get_task_count(postings.sparkSession), pairs.count() // _TILE_PAIRS_PER_TASK
    )
    repartitioned = with_both_texts.repartition(
        n_tasks, *tile_key, "other_kind", "other_tile"
    )
    return repartitioned.selectExpr(
        "texts", "others", "kind = other_kind AND tile = other_tile AS same"
    )


def generate_candidate_pairs(tile_pairs: DataFrame, threshold_pct: int) -> DataFrame:
    """Return cross-component pairs ``a``, ``b`` that pass the positional and sketch filters, with summed ``sizes``."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left_texts, right_texts, is_same_tile in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            sides = left_texts.values, right_texts.values
            nodes, roots, sizes, remaining_counts, private_counts = (
                [side.field(name).to_numpy() for side in sides]
                for name in ("node", "root", "size", "rest", "private")
            )
            size_sums = np.add.outer(*sizes)
            min_distance = np.add.outer(*private_counts)
            for sketch_words in zip(
                *(to_matrix(side.field("sketch")).view(np.uint64).T for side in sides)
            ):
                min_distance += np.bitwise_count(np.bitwise_xor.outer(*sketch_words))
            max_overlap = np.minimum(
                np.minimum.outer(*remaining_counts), (size_sums - min_distance) // 2
            )
            is_candidate = (
                100 * max_overlap >= threshold_pct * (size_sums - max_overlap)
            ) & np.not_equal.outer(*roots)
            left, right = np.nonzero(
                is_candidate & np.less.outer(*nodes)
                if is_same_tile.as_py()
                else is_candidate
            )
            endpoints = np.sort([nodes[0][left], nodes[1][right]], axis=0)
            yield pa.record_batch(
                [*endpoints, size_sums[left, right]], ["a", "b", "sizes"]
            )

    return tile_pairs.mapInArrow(compare_tiles, "a long, b long, sizes long")
