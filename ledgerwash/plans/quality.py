"""Data profiling and quality checks to run before cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    grouping_id,
    isnull,
    lit,
)

from ledgerwash import purchases
from ledgerwash.functions.columns import first_matching_label
from ledgerwash.functions.dates import parse_date, parse_time
from ledgerwash.functions.numbers import line_total, parse_money, round_money, to_number
from ledgerwash.functions.postal import HIGHEST_CODE, format_postal_code, postal_number
from ledgerwash.functions.text import (
    fold,
    folded_or_null,
    map_synonyms,
    lookup_standard_name,
)
from ledgerwash.operators import dependencies, duplicates, profiling
from ledgerwash.operators.ranges import with_narrowest_range
from ledgerwash.operators.sampling import top_n_with_total, stratified_sample
from ledgerwash.operators.summaries import VIOLATIONS_SAMPLE_SIZE
from ledgerwash.plans.standardize import sale_month, with_amounts
from ledgerwash.purchases import PURCHASE_ID
from ledgerwash.sources.tables import (
    EXPORT,
    POSTAL_RANGES,
    read_export,
    read_marketplace,
    read_table,
    repartition_small_scan,
)

# The parser that the cleaning pipeline applies to each typed column.
PARSERS = {
    "data": parse_date,
    "hora": parse_time,
    "valor": parse_money,
    "quantidade": to_number,
    "frete": to_number,
    "total": to_number,
}

# Purchase-level columns, which should have the same value on every row of a purchase.
PURCHASE_WIDE = (
    "cliente",
    "vendedor",
    "status",
    "pagamento",
    "cep",
    "cidade",
    "estado",
)

DEPENDENCY_COLUMNS = (
    PURCHASE_ID,
    "produto",
    "marca",
    "vendedor",
    "cep",
    "cidade",
    "estado",
)

SAMPLE_PER_STRATUM = 100

# Placeholder for the rolled-up dimension in scorecard subtotal rows.
EVERY = "*"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the export, to see what cleaning it needs."""
    return profiling.column_profile(
        read_export(spark, data_dir), purchases.TEXT_COLUMNS
    )


def value_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of each categorical column with their counts, in order of appearance."""
    df = read_export(spark, data_dir)
    return profiling.value_dictionary(df, purchases.CATEGORIES, "line_id").selectExpr(
        "column_name",
        "name AS spelling",
        "lines",
        "first_seen AS first_line_id",
        "ordinal",
    )


def format_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile date, time and amount formats, and report which ones fail to parse."""
    return profiling.format_patterns(read_export(spark, data_dir), PARSERS, "line_id")


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the first row of each group and counting its copies."""
    df = read_table(spark, data_dir, EXPORT)
    return duplicates.drop_duplicates(df, "line_id", count_as="copies")


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate rows: same purchase, price and quantity, and a similar product name."""
    return duplicates.find_near_duplicates(
        read_export(spark, data_dir),
        order="line_id",
        same=[
            col(PURCHASE_ID),
            parse_money(col("valor")),
            to_number(col("quantidade")),
        ],
        name=folded_or_null(col("produto")),
        threshold=purchases.PRODUCT_SIMILARITY_THRESHOLD,
    )


def check_totals(lines: DataFrame) -> DataFrame:
    """Add stated, expected, difference and verdict columns. Amounts must already be numeric."""
    stated = col("stated")
    expected = col("expected")
    validation_rules = [
        ("unverifiable", expected.isNull()),
        ("missing", stated.isNull()),
        ("ok", stated == expected),
    ]
    return (
        lines.withColumn("stated", round_money(col("total")))
        .withColumn(
            "expected", line_total(col("valor"), col("quantidade"), col("frete"))
        )
        .withColumn("difference", round_money(stated - expected))
        .withColumn("verdict", first_matching_label(validation_rules, "wrong"))
    )


def validate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stated total against price times quantity plus shipping fee."""
    validated_df = check_totals(with_amounts(read_export(spark, data_dir)))
    return validated_df.select("line_id", "stated", "expected", "difference", "verdict")


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count five defect types per seller and month, with subtotals and a grand total."""
    defect_flags = {
        "bad_price": isnull("valor"),
        "bad_quantity": isnull("quantidade") | (col("quantidade") < 0),
        "bad_fee": isnull("frete") | (col("frete") < 0),
        "unknown_status": lookup_standard_name(
            col("status"), purchases.STATUS_SYNONYMS
        ).isNull(),
        "wrong_total": col("verdict") == "wrong",
    }
    dimensions = {
        "seller": coalesce(fold(col("vendedor")), lit("")),
        "sale_month": sale_month(),
    }
    seller_month_counts = (
        check_totals(with_amounts(read_export(spark, data_dir)))
        .withColumns(dimensions | defect_flags)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("lines"),
            *(count_if(name).alias(name) for name in defect_flags),
            count_if(~greatest(*defect_flags)).alias("sound"),
        )
    )
    # The cube expands its input fourfold, so run it on pre-aggregated counts instead of raw rows.
    grain = get(
        lit(["seller_month", "seller", "month", "all"]), grouping_id().cast("int")
    )
    return (
        seller_month_counts.cube(*dimensions)
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in ("lines", *defect_flags)),
            (F.sum("sound") / F.sum("lines")).alias("sound_share"),
        )
        .fillna(EVERY, list(dimensions))
        .select("grain", *dimensions, "lines", *defect_flags, "sound_share")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted random sample for manual review, stratified by defect type."""
    strata = [
        ("price", parse_money(col("valor")).isNull()),
        ("date", parse_date(col("data")).isNull()),
        ("fee", to_number(col("frete")).isNull()),
        ("seller", isnull("vendedor")),
    ]
    stratum = first_matching_label(strata, "none").alias("stratum")
    df = read_export(spark, data_dir).select("line_id", stratum)
    return stratified_sample(df, "stratum", "line_id", SAMPLE_PER_STRATUM)


def purchase_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose rows conflict after normalizing case, padding and known synonyms."""
    columns = {name: col(name) for name in PURCHASE_WIDE}
    columns["status"] = map_synonyms(columns["status"], purchases.STATUS_SYNONYMS)
    columns["cep"] = format_postal_code(columns["cep"])
    normalized_columns = {
        name: folded_or_null(column) for name, column in columns.items()
    }
    return dependencies.find_group_conflicts(
        read_export(spark, data_dir), PURCHASE_ID, normalized_columns
    )


def postal_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each row's postal code, city and state against the carrier's postal range table."""
    df = read_export(spark, data_dir).select("line_id", "cep", "cidade", "estado")
    postal_ranges = read_table(spark, data_dir, POSTAL_RANGES).select(
        "range_id",
        "cep_from",
        "cep_to",
        "cidade",
        "estado",
        *(
            folded_or_null(col(name)).alias(f"folded_{name}")
            for name in ("cidade", "estado")
        ),
    )
    joined_df = with_narrowest_range(
        df.withColumn("code", postal_number(col("cep"))),
        "code",
        postal_ranges,
        "cep_from",
        "cep_to",
        HIGHEST_CODE,
    )

    def has_mismatch(name: str) -> Column:
        return folded_or_null(col(name)) != col(f"range.folded_{name}")

    validation_rules = [
        ("invalid", isnull("code")),
        ("unlisted", isnull("range")),
        ("other_city", has_mismatch("cidade")),
        ("other_state", has_mismatch("estado")),
    ]
    return joined_df.select(
        "line_id",
        format_postal_code(col("cep")).alias("cep"),
        "range.range_id",
        col("range.cidade").alias("listed_cidade"),
        col("range.estado").alias("listed_estado"),
        first_matching_label(validation_rules, "ok").alias("verdict"),
    )


def dependency_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure marketplace functional dependencies to see which are safe to repair with the mode."""
    df = repartition_small_scan(read_marketplace(spark, data_dir), "entry_id")
    return dependencies.dependency_strength(df, DEPENDENCY_COLUMNS)


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List marketplace rows whose brand is not a modal (most frequent) brand for their product."""
    df = read_marketplace(spark, data_dir, PURCHASE_ID, "produto", "marca")
    return dependencies.find_dependency_violations(
        df, "produto", "marca", list_ties=True
    )


def violation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five product-to-brand dependency violations and the total count."""
    return top_n_with_total(
        dependency_violations(spark, data_dir), ["entry_id"], VIOLATIONS_SAMPLE_SIZE
    )
