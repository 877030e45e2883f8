"""Fuzzy matching of product, customer and city names in the raw export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from ledgerwash.functions.postal import format_postal_code
from ledgerwash.functions.similarity import similarity as similarity_score
from ledgerwash.functions.text import extract_digits, fold, folded_or_null
from ledgerwash.operators import canonical, similarity
from ledgerwash.operators.columns import ColumnRule
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.modes import group_mode
from ledgerwash.plans.standardize import product_name
from ledgerwash.purchases import DEFAULTS, PRODUCT_SIMILARITY_THRESHOLD
from ledgerwash.scratch import resolve_output_dir, materialize
from ledgerwash.sources.batches import AppendTable
from ledgerwash.sources.tables import (
    EXPORT,
    FEED,
    POSTAL_RANGES,
    read_export,
    read_table,
)

SWEPT_THRESHOLDS = (60, 70, 80, 90)
CITY_SIMILARITY = 60

# Matching customer names nationwide needs a higher threshold than matching within a postal code.
NEIGHBOUR_SIMILARITY = 85
CUSTOMER_SIMILARITY = 92

DICTIONARY_SCHEMA = (
    "name string, canonical string, origin string, nearest string, score int"
)


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of product names that meet the similarity threshold."""
    return similarity.similarity_join(
        _build_product_vocabulary(spark, data_dir), PRODUCT_SIMILARITY_THRESHOLD
    )


def approx_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly similar customer names across all locations. May miss a few pairs."""
    names = _vocabulary(spark, data_dir, "cliente", folded_or_null)
    return similarity.approx_similarity_join(names, CUSTOMER_SIMILARITY)


def fuzzy_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized and canonical product name for each row."""
    normalized_df = read_export(spark, data_dir).withColumn(
        "name", product_name(col("produto"))
    )
    df = normalized_df.selectExpr("line_id", "name", "name AS produto")
    return canonical.fuzzy_canonicalize(
        df, "produto", "line_id", PRODUCT_SIMILARITY_THRESHOLD
    )


def fuzzy_canonicalize_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize customer names, blocking on postal code and skipping unknown codes."""
    df = read_export(spark, data_dir).select(
        "line_id",
        format_postal_code(col("cep")).alias("cep"),
        folded_or_null(col("cliente")).alias("name"),
    )
    masked_df = df.withColumn("name", when(col("cep") != DEFAULTS["cep"], col("name")))
    names = canonical.build_vocabulary(masked_df, "name", "line_id", ["cep"])
    mapping = canonical.canonical_names(names, NEIGHBOUR_SIMILARITY, ["cep"])
    return mapping.select("cep", "name", "canonical", "lines")


def similar_name_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product names into connected components of the similarity graph."""
    return canonical.name_components(
        _build_product_vocabulary(spark, data_dir), PRODUCT_SIMILARITY_THRESHOLD
    )


def fuzzy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of product name canonicalization at several similarity thresholds."""
    return canonical.sweep_thresholds(
        _build_product_vocabulary(spark, data_dir), SWEPT_THRESHOLDS
    )


def suspect_name_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely false-positive product name merges, where the brands or digits differ."""
    variant_counts = (
        read_table(spark, data_dir, EXPORT).groupBy("produto", "marca").count()
    )
    normalized_counts = variant_counts.withColumns(
        {"name": product_name(col("produto")), "brand": folded_or_null(col("marca"))}
    )
    brand_modes = materialize(
        group_mode(normalized_counts, ["name"], "brand", weight="count").select(
            "name", "mode"
        )
    )
    merges = _build_product_mapping(spark, data_dir).where("name != canonical")
    for join_key in ("name", "canonical"):
        brand_lookup = brand_modes.select(
            col("name").alias(join_key), col("mode").alias(f"{join_key}_brand")
        )
        merges = join_lookup(merges, brand_lookup, [join_key])

    name = col("name")
    canonical_name = col("canonical")
    brand_differs = coalesce(col("name_brand") != col("canonical_brand"), lit(False))
    return merges.select(
        name,
        canonical_name,
        similarity_score(name, canonical_name).alias("score"),
        "lines",
        brand_differs.alias("brand_differs"),
        (extract_digits(name) != extract_digits(canonical_name)).alias("digits_differ"),
    ).where("brand_differs OR digits_differ")


def fuzzy_lookup_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each city spelling to the most similar city in the carrier's postal range table."""
    spellings = _vocabulary(spark, data_dir, "cidade", folded_or_null)
    cities = read_table(spark, data_dir, POSTAL_RANGES).select("cidade").distinct()
    candidates = cities.withColumn("name", fold(col("cidade")))
    matched_df = similarity.with_best_match(spellings, candidates, CITY_SIMILARITY)
    return matched_df.selectExpr("name AS spelling", "lines", "cidade", "score")


def extend_name_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new product names from the change feed to the stored dictionary and return it.

    If the dictionary doesn't exist yet, it is first initialized from the export.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/name_dictionary"
    dictionary = AppendTable(spark, path, DICTIONARY_SCHEMA)
    if not dictionary.batches():
        null_match_columns = {
            "nearest": lit(None).cast("string"),
            "score": lit(None).cast("int"),
        }
        mapping = _build_product_mapping(spark, data_dir)
        dictionary.write(
            mapping.withColumns({"origin": lit("stored"), **null_match_columns}), 0
        )
    messages = read_table(spark, data_dir, FEED).where("NOT is_deleted")
    add_names(dictionary, messages.select(product_name(col("produto")).alias("name")))
    return dictionary.read()


def add_names(
    dictionary: AppendTable,
    names: DataFrame,
    threshold: int = PRODUCT_SIMILARITY_THRESHOLD,
) -> None:
    """Append new names to a dictionary without modifying existing entries.

    Each name maps to the canonical name of its best match ("matched"), or to itself if there is
    none ("new"). Names in the same batch are not compared with each other.
    """
    existing_entries = dictionary.read()
    new_names = names.distinct().dropna().join(existing_entries, "name", "left_anti")
    candidates = existing_entries.selectExpr("name", "name AS nearest", "canonical")
    new_entries = similarity.with_best_match(
        new_names, candidates, threshold
    ).withColumns(
        {
            "origin": when(isnull("nearest"), "new").otherwise("matched"),
            "canonical": coalesce("canonical", "name"),
        }
    )
    dictionary.write(new_entries, dictionary.next_batch())


def _vocabulary(
    spark: SparkSession, data_dir: str, column: str, prepare: ColumnRule
) -> DataFrame:
    df = read_table(spark, data_dir, EXPORT)
    return canonical.build_prepared_vocabulary(df, column, "line_id", prepare)


def _build_product_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vocabulary(spark, data_dir, "produto", product_name)


def _build_product_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical.canonical_names(
        _build_product_vocabulary(spark, data_dir), PRODUCT_SIMILARITY_THRESHOLD
    )
