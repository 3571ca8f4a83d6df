"""Python reference implementation that builds the full Merkle tree for a small list of rows (dicts)."""

import hashlib


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes):
    """Return the root hash and each leaf's proof path: its left and right siblings at every level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, pos in zip(paths, positions):
            path.append((nodes[pos // 8 * 8 : pos], nodes[pos + 1 : pos // 8 * 8 + 8]))
        nodes, positions = [
            digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)
        ], [i // 8 for i in positions]
    return nodes[0], paths


def build_report(rows, tamper=lambda row: row):
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, hash_leaf(row)),
    )
    groups = [[row for row in sorted_rows if row["lang"] == lang] for lang in langs]
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in group]) for group in groups
    ]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in subtrees])
    for group, (subroot, paths), subroot_path in zip(groups, subtrees, subroot_paths):
        for row, path in zip(group, paths):
            node = hash_leaf(tamper(row))
            for left, right in path + subroot_path:
                node = digest(*left, node, *right)
            proof = digest(
                *(
                    sibling
                    for left, right in path + subroot_path
                    for sibling in left + right
                )
            )
            yield row["doc_id"], hash_leaf(
                row
            ), subroot, root, proof, node, node == root
