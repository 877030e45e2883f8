"""Snapshot summaries that hold all inputs to a change report and can be persisted and merged.

A summary is a few narrow tables of counts. The counts are additive, so a table's summary can be
built from its partitions' summaries, and snapshots can be compared without their source rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
)

from ledgerwash.functions.columns import all_not_null, named
from ledgerwash.operators.columns import InputError, union_all

VIOLATIONS_SAMPLE_SIZE = 5


@dataclass(frozen=True)
class ColumnRoles:
    """Mapping of report roles to column names. Any of them may be missing from a snapshot."""

    key: str
    status: str = "status"
    product: str = "produto"
    brand: str = "marca"
    order: str = "line_id"


@dataclass(frozen=True)
class Summary:
    """A snapshot's schema (``columns``) and whichever of these ``tables`` that schema supports.

    ======== ==================================================================================
    totals   rows, and nulls, an array of per-column null counts.
    keys     key, status and rows, for non-null keys.
    brands   product, brand and rows, for non-null products and brands.
    examples order, key, product and brand of at least the first rows of each product and brand.
    ======== ==================================================================================

    A count may be split over several rows until the summary is ``compacted``.
    """

    roles: ColumnRoles
    columns: Mapping[str, str]
    tables: Mapping[str, DataFrame]

    def compacted(self) -> "Summary":
        """Return an equivalent summary for storage, with counts aggregated and examples capped."""
        tables = dict(self.tables)
        for name in tables.keys() & {"keys", "brands"}:
            grouped = tables[name].groupBy(*tables[name].drop("rows").columns)
            tables[name] = grouped.agg(F.sum("rows").alias("rows"))
        if "examples" in tables:
            # Spark pushes the limit down, so each task shuffles only its first few rows per group.
            window = Window.partitionBy("product", "brand").orderBy(
                *tables["examples"].columns
            )
            ranked = tables["examples"].withColumn("place", row_number().over(window))
            tables["examples"] = ranked.where(
                col("place") <= VIOLATIONS_SAMPLE_SIZE
            ).drop("place")
        return replace(self, tables=tables)


def summarize(df: DataFrame, roles: ColumnRoles) -> Summary:
    """Build a table's summary lazily. Nothing is computed until it is stored or compared."""
    role_columns = {
        role: name for role, name in asdict(roles).items() if name in df.columns
    }

    def select_roles(*role_names: str) -> DataFrame:
        return df.select(
            *(
                named(role_columns[role]).alias(role)
                for role in role_names
                if role in role_columns
            )
        )

    null_counts = array(*(count_if(named(name).isNull()) for name in df.columns))
    tables = {
        "totals": df.agg(count("*"), null_counts.cast("array<bigint>")).toDF(
            "rows", "nulls"
        )
    }
    one = lit(1).cast("bigint")
    if "key" in role_columns:
        tables["keys"] = (
            select_roles("key", "status")
            .where(isnotnull("key"))
            .withColumn("rows", one)
        )
    if "product" in role_columns and "brand" in role_columns:
        brand_keys = ("product", "brand")
        tables["examples"] = select_roles("order", "key", *brand_keys).where(
            all_not_null(brand_keys)
        )
        tables["brands"] = (
            tables["examples"].select(*brand_keys).withColumn("rows", one)
        )
    return Summary(roles, dict(df.dtypes), tables)


def merge(parts: Sequence[Summary]) -> Summary:
    """Merge partial summaries into one. They must have the same schema and column roles."""
    first = parts[0]
    schema = list(first.columns.items())
    if any(
        part.roles != first.roles or list(part.columns.items()) != schema
        for part in parts
    ):
        raise InputError("The parts of a snapshot differ in their columns or roles.")
    tables = {
        name: union_all(part.tables[name] for part in parts) for name in first.tables
    }
    return replace(first, tables=tables)
