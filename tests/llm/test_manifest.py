"""Tests for the manifest against a reference Merkle tree built level by level in pure Python."""

import hashlib

import pytest
from pyspark.sql.functions import array_join, col, lit, sha2

from ledgerwash.llm import jobs
from ledgerwash.llm.manifest import FIELDS, Manifest, write_manifest
from ledgerwash.llm.merkle_paths import compute_root
from tests.llm.corpus import CLASHING_NAMES, make_edge_case_documents
from tests.support import assert_rows, collect_rows, measure_shuffle_sizes

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def build_merkle_tree(level):
    """Return the Merkle root and each leaf's path, as one (sibling group, position) per level."""
    paths = [[] for _ in level]
    while len(level) > 1:
        pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
        for index, path in enumerate(paths):
            pair_index, position = divmod(index >> len(path), 2)
            path.append((pairs[pair_index], position))
        level = list(map(digest, pairs))
    return level[0], paths


def brute_force_audit_edits(rows, edits):
    """Yield the expected ``audit_edits`` rows, given a mapping of old to new leaf hashes."""
    langs = sorted(
        {row[2] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [build_merkle_tree(list(map(leaf, group))) for group in groups]
    root, subroot_paths = build_merkle_tree([subroot for subroot, _ in trees])
    for group, (subroot, leaf_paths), subroot_path in zip(groups, trees, subroot_paths):
        for row, leaf_path in zip(group, leaf_paths):
            node_hash = edits.get(leaf(row), leaf(row))
            siblings = []
            for pair, position in leaf_path + subroot_path:
                node_hash = digest([*pair[:position], node_hash, *pair[position + 1 :]])
                siblings += pair[:position] + pair[position + 1 :]
            yield row[0], leaf(row), subroot, root, digest(
                siblings
            ), node_hash, node_hash == root


def create_edits_df(spark, edits):
    return spark.createDataFrame(list(edits), "leaf string, new_leaf string")


def make_block_boundary_rows():
    """Build rows with group sizes around block boundaries, and more groups than fit in one block."""
    sizes = {
        None: 3,
        "": 1,
        "de": 2,
        "en": 37,
        "es": 4,
        "fr": 5,
        "Zu": 16,
        "😀": 17,
        "￮": 8,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        (n * 31 % 97 - 40, "web", lang, n, f"text {n}") for n, lang in enumerate(langs)
    ]


def test_audit_edits_matches_brute_force(spark, shop):
    rows = [tuple(row[name] for name in FIELDS) for row in shop["documents"]]
    edits = {leaf(row): leaf((*row[:4], "rewritten")) for row in rows[::5]}
    documents = spark.read.parquet(f"{shop.folder}/documents.parquet")
    audit_df = jobs.audit_edits(documents, create_edits_df(spark, edits.items()))
    assert_rows(audit_df, brute_force_audit_edits(rows, edits))


def test_edge_cases_on_large_data_paths(spark, low_limits):
    rows = [
        (n, source, source, len(text or "") or None, text)
        for n, text, source in make_edge_case_documents()
    ]
    rows += [rows[3]] * 600
    edits = {
        leaf(rows[3]): digest("other"),
        leaf(rows[0]): leaf(rows[0]),
        "absent": digest("x"),
    }
    clashing_columns = dict.fromkeys(
        [*CLASHING_NAMES, "tree", "member", "digest", "index"], lit(0)
    )
    documents = spark.createDataFrame(rows, SCHEMA).withColumns(clashing_columns)
    audit_df = jobs.audit_edits(documents, create_edits_df(spark, [*edits.items()] * 2))
    assert_rows(audit_df, brute_force_audit_edits(rows, edits))


def test_version_copies_edited_path_and_shares_other_nodes(spark, tmp_path):
    rows = make_block_boundary_rows()
    write_manifest(spark.createDataFrame(rows, SCHEMA), str(tmp_path), block_height=2)
    manifest = Manifest(spark, str(tmp_path))
    base_nodes = {
        node_hash: children for node_hash, *children in collect_rows(manifest.nodes())
    }

    def get_leaves(node, nodes):
        if node not in nodes:
            return [node]
        return [
            leaf_hash
            for child in nodes[node]
            if child
            for leaf_hash in get_leaves(child, nodes)
        ]

    edited = {leaf(row): (*row[:4], "rewritten") for row in rows}
    expected = list(
        brute_force_audit_edits(rows, {old: leaf(row) for old, row in edited.items()})
    )
    leaves = [row[1] for row in expected]
    assert (
        get_leaves(manifest.root(), base_nodes) == leaves
        and manifest.root() == expected[0][3]
    )

    for batch in (leaves[:9], leaves[9:]):
        added_df = manifest.add_versions(
            create_edits_df(spark, ((old, leaf(edited[old])) for old in batch))
        )
        assert added_df.count() == len(batch)
    versions = {row.nodes[0].digest: row for row in manifest.versions().collect()}
    for old, row in edited.items():
        version = versions[leaf(row)]
        updated_rows = [row if leaf(other) == old else other for other in rows]
        assert version.root == next(brute_force_audit_edits(updated_rows, {}))[3]
        new_nodes = {node.digest: (node.left, node.right) for node in version.nodes[1:]}
        assert len(new_nodes) <= 6 + 4 and not new_nodes.keys() & base_nodes.keys()
        assert get_leaves(version.root, base_nodes | new_nodes) == [
            leaf(row) if other == old else other for other in leaves
        ]


def test_version_proofs_match_rebuilt_tree(spark, tmp_path):
    rows = make_block_boundary_rows()
    manifest = write_manifest(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path), block_height=4
    )
    # Edit a leaf that is its group's subroot, one in the largest group, and one in the last group.
    index_by_new_leaf = {leaf((*rows[i][:4], "rewritten")): i for i in (3, 20, 70)}
    edits = create_edits_df(
        spark, ((leaf(rows[i]), new) for new, i in index_by_new_leaf.items())
    )
    for version in manifest.add_versions(edits).collect():
        i = index_by_new_leaf.pop(version.nodes[0].digest)
        updated_rows = [*rows[:i], (*rows[i][:4], "rewritten"), *rows[i + 1 :]]
        proofs = manifest.proofs_in(version).select(
            *("doc_id", "leaf", "subroot", "root"),
            sha2(array_join("path.sibling", ""), 256),
            compute_root(col("leaf"), col("path")),
        )
        assert_rows(
            proofs, (row[:-1] for row in brute_force_audit_edits(updated_rows, {}))
        )
        assert measure_shuffle_sizes(proofs) == []
    assert not index_by_new_leaf


def test_single_leaf_is_root_and_rejects_conflicting_edits(spark, tmp_path):
    row = (1, None, None, None, "")
    manifest = write_manifest(spark.createDataFrame([row], SCHEMA), str(tmp_path))
    assert (
        manifest.root() == digest("1:1---0:") and manifest.proofs().first().path == []
    )
    with pytest.raises(ValueError, match="several edits"):
        manifest.add_versions(
            create_edits_df(spark, [(leaf(row), "a"), (leaf(row), "b")])
        )
    version = manifest.add_versions(create_edits_df(spark, [(leaf(row), "a")])).first()
    proofs = manifest.proofs_in(version).select("leaf", "path", "subroot", "root")
    assert collect_rows(proofs) == [("a", [], "a", "a")]


def test_empty_input_has_no_root(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        jobs.audit_edits(empty_df, create_edits_df(spark, []), str(tmp_path)).collect()
        == []
    )
    assert Manifest(spark, f"{tmp_path}/manifest").root() is None
