"""Merging the spellings of a name into one canonical spelling.

All the comparing is done on the vocabulary, the table of distinct names. The rows themselves are
only counted once and joined to the finished mapping.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    when,
)

from ledgerwash.functions.columns import named
from ledgerwash.operators.candidates import Threshold
from ledgerwash.operators.columns import ColumnRule, create_label_rows, union_all
from ledgerwash.operators.graphs import connected_components
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.modes import most_frequent
from ledgerwash.operators.seeds import (
    index_by_first_seen,
    find_seed_edges,
    find_spanning_edges,
)
from ledgerwash.scratch import Stored


def build_vocabulary(
    rows: DataFrame, column: str, order: str, block: Sequence[str] = ()
) -> DataFrame:
    """List the distinct non-null values as (``block``, name, lines, first_seen).

    first_seen is the lowest ``order`` among a name's rows.
    """
    # Null is dropped by its count. A filter on the name would be pushed down and compute it twice.
    return (
        rows.groupBy(*block, named(column).alias("name"))
        .agg(count(named(column)).alias("lines"), F.min(order).alias("first_seen"))
        .where(col("lines") > 0)
    )


def build_prepared_vocabulary(
    rows: DataFrame, column: str, order: str, prepare: ColumnRule
) -> DataFrame:
    """The ``vocabulary`` of ``prepare`` of a column, which is applied per spelling, not per row."""
    name = col("name")
    return (
        build_vocabulary(rows, column, order)
        .withColumn("name", prepare(name))
        .groupBy(name)
        .agg(
            F.sum(when(name.isNotNull(), col("lines"))).alias("lines"),
            F.min("first_seen").alias("first_seen"),
        )
        .where(col("lines") > 0)
    )


def canonical_names(
    names: DataFrame, threshold: Threshold, block: Sequence[str] = ()
) -> DataFrame:
    """Map a ``vocabulary`` to (``block``, name, lines, canonical, is_seed).

    Names are visited in order of first appearance. A name is a seed unless it is similar to an
    earlier seed. A seed's winner is the most frequent of all names similar to it, and each name
    takes the winner of the last seed similar to it. Chains are not followed.
    """
    indexed = index_by_first_seen(names, block)
    links = find_seed_edges(indexed, threshold, block)
    members = join_lookup(
        links, indexed.select(*block, "node", "name", "lines"), ["node"]
    )
    winners = members.groupBy("seed").agg(
        most_frequent("name", "lines").alias("winner")
    )
    return (
        join_lookup(members, winners, ["seed"])
        .groupBy(*block, "name", "lines")
        .agg(
            max_by("winner", "seed").alias("canonical"),
            bool_or(col("seed") == col("node")).alias("is_seed"),
        )
    )


def replace_names(
    rows: DataFrame,
    column: str,
    mapping: DataFrame | Stored,
    block: Sequence[str] = (),
    row_id: str | None = None,
) -> DataFrame:
    """Replace ``column`` through a (``block``, name, canonical) table. Unlisted names stay."""
    changes = mapping.where("name != canonical").select(
        *block, col("name").alias(column), col("canonical").alias("_canonical")
    )
    return (
        join_lookup(rows, changes, [*block, column], row_id=row_id)
        .withColumn(column, coalesce("_canonical", named(column)))
        .drop("_canonical")
    )


def fuzzy_canonicalize(
    rows: DataFrame, column: str, order: str, threshold: int, block: Sequence[str] = ()
) -> DataFrame:
    """Replace each name by its canonical spelling. ``order`` stands for the order of the file."""
    mapping = canonical_names(
        build_vocabulary(rows, column, order, block), threshold, block
    )
    return replace_names(rows, column, mapping, block)


def sweep_thresholds(names: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count, for each threshold, how much ``canonical_names`` would change in a vocabulary."""
    # Each threshold is a block of its own, so all of them are worked out in the same jobs.
    each_threshold = explode(lit(list(thresholds))).alias("threshold")
    mapping = canonical_names(
        names.select("*", each_threshold), "threshold", ["threshold"]
    )
    placeholders = create_label_rows(names.sparkSession, "threshold", thresholds)
    changed = col("name") != col("canonical")
    return (
        union_all([mapping, placeholders])
        .groupBy("threshold")
        .agg(
            count("name").alias("names"),
            count_if("is_seed").alias("seeds"),
            count_distinct("canonical").alias("canonical_names"),
            count_if(changed).alias("changed_names"),
            F.sum(when(changed, col("lines")).otherwise(0)).alias("changed_lines"),
        )
    )


def name_components(names: DataFrame, threshold: int) -> DataFrame:
    """Group a vocabulary by chains of similarity, which doesn't depend on the order of rows.

    Returns name, lines, canonical (the group's most frequent name) and component_names.
    """
    nodes = index_by_first_seen(names)
    edges = find_spanning_edges(nodes, threshold)
    labelled = connected_components(nodes.frame.select("node", "name", "lines"), edges)
    components = labelled.groupBy("component").agg(
        most_frequent("name", "lines").alias("canonical"),
        count("*").alias("component_names"),
    )
    return join_lookup(labelled, components, ["component"]).drop("node", "component")
