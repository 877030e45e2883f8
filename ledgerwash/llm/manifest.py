"""Versioned Merkle manifest of a dataset, with a single root hash that covers every row.

Each group of rows, such as a language, has its own tree, and a top-level tree combines the groups'
subroots. Trees are split into aligned blocks of a fixed height. Each block is stored as one row,
and the roots of one tier of blocks are the bottom nodes of the next, so a group of any size is
distributed across the cluster and the texts are never shuffled. A top-down pass then adds each
block's proof path to the root.

The tree is persistent (Driscoll, Sarnak, Sleator and Tarjan, 1989). Nodes are immutable and refer
to their children by digest. Editing a leaf creates a version by path copying: the leaf's ancestors
are copied, first within its block and then through the upper tiers, and all other nodes are shared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from ledgerwash.functions.columns import named
from ledgerwash.llm import merkle_paths
from ledgerwash.llm.documents import ID, TEXT
from ledgerwash.operators.columns import union_all
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.ordering import with_increasing_id
from ledgerwash.scratch import checkpoint, stage, materialize, workspace
from ledgerwash.sources.batches import AppendTable

FIELDS = (ID, "source", "lang", "n_chars", TEXT)
BLOCK_HEIGHT = 9

# A leaf's position is its tree, its block in the lowest tier, and its slot in that block. Tree
# names sort in the same order as their groups, with the null group first.
POSITION_COLUMNS = ["tree", "block", "slot"]
_BLOCK_KEYS = ["tree", "block"]
_VERSION_SCHEMA = (
    "tree string, block bigint, slot int, root string, "
    "nodes array<struct<digest: string, left: string, right: string>>"
)
# Blocks are wide rows, so Parquet's default row group size would load too many of them at once.
_PARQUET_WRITE_OPTIONS = {"parquet.block.size": 8 * 2**20, "compression": "zstd"}


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Compute a row's leaf digest from the given columns."""
    return merkle_paths.row_digest(map(named, fields))


class Manifest:
    """A manifest stored in ``folder`` by ``write_manifest``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._blocks = spark.read.parquet(f"{folder}/blocks")
        self._upper = spark.read.schema("levels array<array<string>>").parquet(
            f"{folder}/upper"
        )
        self._versions = AppendTable(spark, f"{folder}/versions", _VERSION_SCHEMA)

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or None if the dataset is empty."""
        block = self._blocks.select("root").first()
        return block.root if block else None

    def leaves(self) -> DataFrame:
        """Return one row per leaf, with the ``POSITION_COLUMNS``, doc_id and leaf."""
        members = arrays_zip(col("members").alias(ID), col("levels")[0].alias("leaf"))
        exploded = self._blocks.select(
            *_BLOCK_KEYS, posexplode(members).alias("slot", "member")
        )
        return exploded.select(*POSITION_COLUMNS, "member.*")

    def proofs(self) -> DataFrame:
        """Return ``leaves`` with subroot, root and the path for ``merkle_paths.compute_root``."""

        def build_proof(leaf: Column, slot: Column) -> Column:
            doc_id = get("members", slot).alias(ID)
            path = _full_proof_path(slot).alias("path")
            return struct(slot.alias("slot"), doc_id, leaf.alias("leaf"), path)

        proofs = inline(transform(col("levels")[0], build_proof))
        return self._blocks.select(*_BLOCK_KEYS, proofs, "subroot", "root")

    def nodes(self) -> DataFrame:
        """Return the inner nodes of the original tree as (digest, left, right)."""
        blocks = self._blocks.select("levels").union(self._upper)
        return blocks.select(inline(merkle_paths.inner_nodes(col("levels"))))

    def add_versions(self, edits: DataFrame) -> DataFrame:
        """Append one version for each leaf matched by ``edits``, a DataFrame of (leaf, new_leaf).

        Returns the new ``versions``, each differing from the original in that leaf only. Duplicate
        leaves each get a version, and edits that match no leaf are ignored. Conflicting edits to
        the same leaf must be submitted in separate calls.
        """
        new_leaf = F.max("new_leaf")
        has_conflict = F.min("new_leaf") != F.max("new_leaf")
        per_leaf = edits.groupBy("leaf").agg(
            new_leaf.alias("new"), has_conflict.alias("has_rival")
        )
        updates = materialize(per_leaf, rivals=count_if("has_rival"))
        if updates.metrics["rivals"]:
            raise ValueError(
                f"{updates.metrics['rivals']} leaves are given several edits at once."
            )
        per_block = (
            join_lookup(self.leaves(), updates.select("leaf", "new"), ["leaf"], "inner")
            .groupBy(*_BLOCK_KEYS)
            .agg(collect_list(struct("slot", "new")).alias("edits"))
        )

        def build_version(edit: Column) -> Column:
            block_path = merkle_paths.proof_path(col("levels"), edit["slot"])
            block_nodes = merkle_paths.copy_path(
                merkle_paths.new_leaf(edit["new"]), block_path
            )
            nodes = merkle_paths.copy_path(block_nodes, col("above"))
            return struct(edit["slot"].alias("slot"), nodes.alias("nodes"))

        versions = (
            self._blocks.join(per_block.hint("merge"), _BLOCK_KEYS)
            .select(*_BLOCK_KEYS, inline(transform("edits", build_version)))
            .withColumn("root", element_at("nodes", -1)["digest"])
        )
        batch = self._versions.next_batch()
        self._versions.write(versions, batch)
        return self._versions.read([batch], numbered=True)

    def versions(self) -> DataFrame:
        """Return all versions: the edited leaf's ``POSITION_COLUMNS``, root, batch and new nodes.

        The nodes are ordered from the new leaf up to the root. Their unchanged children are in
        ``nodes()`` and ``leaves()``.
        """
        return self._versions.read(numbered=True)

    def proofs_in(self, version: Row) -> DataFrame:
        """Return the ``proofs`` of all leaves in ``version``, a row of ``versions``.

        Proofs are built from the shared blocks and the version's new nodes, without a shuffle.
        """
        is_edited = least(*(col(name) == version[name] for name in POSITION_COLUMNS))
        leaf, path, subroot = map(col, ("leaf", "path", "subroot"))
        old_digests = merkle_paths.copy_path(merkle_paths.new_leaf(leaf), path)[
            "digest"
        ]
        proof = self.proofs().where(is_edited)
        sides, height = proof.select(
            "path.is_left", array_position(old_digests, subroot)
        ).first()
        digests = [node.digest for node in version.nodes]
        is_in_tree = col("tree") == version.tree
        return self.proofs().withColumns(
            {
                "leaf": when(is_edited, digests[0]).otherwise(leaf),
                "path": merkle_paths.rebase_path(path, sides, digests),
                "subroot": when(is_in_tree, digests[height - 1]).otherwise(subroot),
                "root": lit(version.root),
            }
        )


def write_manifest(
    documents: DataFrame,
    folder: str,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Build a manifest over the documents' ``fields`` and write it to a new ``folder``.

    Leaves are sorted by doc_id within each group. Groups are sorted bytewise, nulls first. A block
    holds up to 2 ** ``block_height`` leaves; the block size does not affect any digest.

    Every row becomes a leaf, including duplicates. Null ids sort first, and rows with the same id
    are sorted by digest. Null and empty values hash differently, long texts are hashed in full, and
    other columns are ignored. Empty input produces no leaves and no root.
    """
    if not 1 <= block_height <= 16:
        raise ValueError(f"A block is from 1 to 16 levels high, not {block_height}.")
    tree = coalesce(concat(lit(":"), named(group).cast("string")), lit("")).alias(
        "tree"
    )
    with workspace(documents.sparkSession):
        member = col(ID).cast("bigint").alias("member")
        digest = leaf_digest(fields).alias("digest")
        tiers = _build_tiers(
            stage(documents.select(tree, member, digest)), block_height
        )
        subroots = _block_roots(tiers[-1]).select(
            lit("").alias("tree"), "member", "digest"
        )
        tiers[-1] = tiers[-1].withColumn("subroot", _local_root())
        tiers += _build_tiers(subroots, block_height)

        upper_tiers = union_all(blocks.select("levels") for blocks in tiers[1:])
        upper_tiers.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{folder}/upper")
        _with_ancestor_paths(tiers).write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            f"{folder}/blocks"
        )
    return Manifest(documents.sparkSession, folder)


def _build_tiers(nodes: DataFrame, block_height: int) -> list[DataFrame]:
    """Build tiers of blocks from nodes (tree, member, digest) until one block per tree remains."""
    nodes, tiers = _with_node_index(nodes), []
    width = col("width")
    sorted_nodes = sort_array(collect_list("node"))
    # A tree ends at its first single-node level, which may be below the full block height.
    remaining_levels = when(width > 1, length(F.bin(width - 1))).otherwise(0)
    height = least(remaining_levels, lit(block_height))
    while True:
        blocks = materialize(
            nodes.withColumn("node", struct("index", "member", "digest"))
            .groupBy("tree", shiftright("index", block_height).alias("block"), width)
            .agg(sorted_nodes.alias("nodes"))
            .select(
                *_BLOCK_KEYS,
                (shiftright(width - 1, block_height) + 1).alias("width"),
                col("nodes.member").alias("members"),
                merkle_paths.build_levels(col("nodes.digest"), height).alias("levels"),
            ),
            widest=F.max("width"),
        )
        tiers.append(blocks.frame)
        if (blocks.metrics["widest"] or 1) == 1:
            return tiers
        nodes = _block_roots(blocks.frame)


def _with_node_index(nodes: DataFrame) -> DataFrame:
    """Add each node's index within its tree and the tree's width, using a single global sort."""
    # Duplicate leaves are interchangeable, so salt the sort key with the partition id to limit skew.
    salted = nodes.withColumn("origin", spark_partition_id())
    sorted_nodes = with_increasing_id(
        salted, ["tree", "member", "digest", "origin"], "index"
    )
    indexed = checkpoint(sorted_nodes.withColumn("slice", spark_partition_id()))
    size = col("size")
    tree_window = Window.partitionBy("tree")
    shift = F.sum(size).over(tree_window.orderBy("slice")) - size - col("first")
    offsets = (
        indexed.groupBy("tree", "slice")
        .agg(count("*").alias("size"), F.min("index").alias("first"))
        .select(
            "tree",
            "slice",
            shift.alias("shift"),
            F.sum(size).over(tree_window).alias("width"),
        )
    )
    return join_lookup(indexed, offsets, ["tree", "slice"]).withColumn(
        "index", expr("index + shift")
    )


def _block_roots(blocks: DataFrame) -> DataFrame:
    """Return a tier's block roots as input nodes for the next tier, each with its block key."""
    member = struct(*_BLOCK_KEYS).alias("member")
    digest = _local_root().alias("digest")
    return blocks.select("tree", col("block").alias("index"), "width", member, digest)


def _with_ancestor_paths(tiers: list[DataFrame]) -> DataFrame:
    """Propagate subroot, root and ancestor paths down the tiers and return the lowest tier."""
    empty_path = array().cast("array<struct<sibling: string, is_left: boolean>>")
    blocks = tiers[-1].withColumns({"root": _local_root(), "above": empty_path})

    def attach_path(member: Column, slot: Column) -> Column:
        return member.withField("above", _full_proof_path(slot))

    for lower_tier in reversed(tiers[:-1]):
        root_cols = (name for name in ("subroot", "root") if name in blocks.columns)
        paths = blocks.select(inline(transform("members", attach_path)), *root_cols)
        blocks = join_lookup(lower_tier, paths, _BLOCK_KEYS, row_id="block")
    return blocks.drop("width")


def _full_proof_path(slot: Column) -> Column:
    return concat(merkle_paths.proof_path(col("levels"), slot), "above")


def _local_root() -> Column:
    return element_at("levels", -1)[0]
