"""Column expressions for binary Merkle trees with lowercase hexadecimal SHA-256 digests.

A parent's digest is the hash of its children's concatenated hex digests. The last node of a level
may have no sibling. A *path* is an array of steps from a node up to a root. Each step holds the
``sibling`` digest (null if there is none) and ``is_left``, true if the sibling is the left child.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_repeat,
    array_size,
    call_function,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    lit,
    octet_length,
    reverse,
    sequence,
    sha2,
    struct,
    transform,
    when,
    zip_with,
)


def row_digest(fields: Iterable[Column]) -> Column:
    """Hash the fields into a leaf digest, encoding each as "length:value", or "-" if null."""

    def encode_field(field: Column) -> Column:
        text = field.cast("string")
        return coalesce(concat(octet_length(text), lit(":"), text), lit("-"))

    return sha2(concat(*map(encode_field, fields)), 256)


def build_levels(digests: Column, height: Column) -> Column:
    """Build an array of tree levels: the given digests, then ``height`` levels of ancestors."""

    def append_parent_level(levels: Column, _: Column) -> Column:
        top = element_at(levels, -1)
        left_indices = sequence(lit(0), array_size(top) - 1, lit(2))
        parents = transform(
            left_indices, lambda i: _parent_digest(get(top, i), get(top, i + 1))
        )
        return array_append(levels, parents)

    return aggregate(array_repeat(lit(0), height), array(digests), append_parent_level)


def inner_nodes(levels: Column) -> Column:
    """Return all nodes above the lowest level as (digest, left, right) structs."""

    def build_level_nodes(parents: Column, child_level: Column) -> Column:
        def get_child(index: Column) -> Column:
            return get(get(levels, child_level), index)

        return transform(
            parents,
            lambda digest, i: _node_struct(
                digest, get_child(2 * i), get_child(2 * i + 1)
            ),
        )

    return flatten(transform(F.slice(levels, 2, array_size(levels)), build_level_nodes))


def proof_path(levels: Column, leaf_index: Column) -> Column:
    """Return the proof path from the node at ``leaf_index`` in the lowest level to the root."""

    def build_step(level: Column, height: Column) -> Column:
        node_index = call_function("shiftright", leaf_index, height)
        sibling = get(level, node_index.bitwiseXOR(1))
        return struct(sibling.alias("sibling"), (node_index % 2 == 1).alias("is_left"))

    return transform(F.slice(levels, 1, array_size(levels) - 1), build_step)


def compute_root(digest: Column, path: Column) -> Column:
    """Compute the root digest from ``digest`` and its path. Used to verify a proof."""
    return aggregate(
        path, digest, lambda acc, step: _parent_digest(*_order_siblings(acc, step))
    )


def new_leaf(digest: Column) -> Column:
    """Return a new version's node array before path copying: a single leaf with null children."""
    return array(_node_struct(digest, *[lit(None).cast("string")] * 2))


def copy_path(nodes: Column, path: Column) -> Column:
    """Extend a version's nodes by path copying, appending one new ancestor per step.

    Each ancestor's children are the previous node and the step's sibling. The siblings and their
    subtrees are shared with the original tree.
    """

    def append_parent(acc: Column, step: Column) -> Column:
        children = _order_siblings(element_at(acc, -1)["digest"], step)
        return array_append(acc, _node_struct(_parent_digest(*children), *children))

    return aggregate(path, nodes, append_parent)


def rebase_path(
    path: Column, edited_sides: Sequence[bool], new_digests: Sequence[str]
) -> Column:
    """Rebase a path of the original tree onto a version whose new nodes have ``new_digests``.

    ``edited_sides`` holds is_left for each step of the edited leaf's path. Starting from the root,
    the two paths diverge at the first step where is_left differs. Only that sibling is replaced.
    """
    sides_from_root = lit(list(reversed(edited_sides))).cast("array<boolean>")
    differs = zip_with(
        reverse(path), sides_from_root, lambda step, side: step["is_left"] != side
    )
    fork_depth = array_position(differs, True).cast("int")
    new_sibling = get(lit(list(reversed(new_digests))), fork_depth)

    def rebase_step(step: Column, height: Column) -> Column:
        is_fork = height == array_size(path) - fork_depth
        return step.withField(
            "sibling", when(is_fork, new_sibling).otherwise(step["sibling"])
        )

    return transform(path, rebase_step)


def _order_siblings(digest: Column, step: Column) -> tuple[Column, Column]:
    sibling = step["sibling"]
    is_left = step["is_left"]
    return when(is_left, sibling).otherwise(digest), when(is_left, digest).otherwise(
        sibling
    )


def _parent_digest(left: Column, right: Column) -> Column:
    return sha2(concat_ws("", left, right), 256)


def _node_struct(digest: Column, left: Column, right: Column) -> Column:
    return struct(digest.alias("digest"), left.alias("left"), right.alias("right"))
