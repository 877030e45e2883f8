"""Row-level standardisation of the raw export. Each row is transformed independently."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    struct,
    when,
)

from ledgerwash import purchases
from ledgerwash.functions import dates, numbers, postal, text
from ledgerwash.operators import columns
from ledgerwash.operators.columns import ColumnRule, apply_to, has_columns
from ledgerwash.operators.synonyms import apply_rules, classify_proposals, propose_rules
from ledgerwash.scratch import resolve_output_dir
from ledgerwash.sources.partitions import PartitionedOutput
from ledgerwash.sources.tables import EXPORT, SYNONYM_RULES, read_export, read_table

# Supported input date formats, in priority order.
DATE_LAYOUTS = ("y-m-d", "y/m/d", "d/m/y", "d.m.y", "m/d/y")

AGREED_COLUMNS = ("status", "pagamento", "cidade", "estado", "pais")
RULED_COLUMNS = ("pagamento", "pais", "estado", "marca", "cidade")
PLAIN_NUMBERS = ("quantidade", "frete", "total")
PARSED_COLUMNS = ("data", "hora", *purchases.AMOUNTS)


def standard_status(status: Column) -> Column:
    """Trim a status and map known synonyms to their canonical value."""
    return coalesce(
        text.lookup_standard_name(status, purchases.STATUS_SYNONYMS), text.trim(status)
    )


def sale_month() -> Column:
    """Return the sale month of a raw row, such as "2024-03", or "unknown"."""
    return dates.month_label(dates.parse_date(col("data")))


def with_amounts(
    raw: DataFrame, parse_price: ColumnRule = numbers.parse_money
) -> DataFrame:
    """Parse price, quantity, shipping fee and total as numeric columns."""
    parsed_price_df = columns.coerce_numeric(raw, ["valor"], parse_price)
    return columns.coerce_numeric(parsed_price_df, PLAIN_NUMBERS)


def standardize(
    raw: DataFrame,
    parse_price: ColumnRule = numbers.parse_money,
    date_layouts: Sequence[str] = (dates.ISO_LAYOUT,),
    **own_rules: ColumnRule,
) -> DataFrame:
    """Trim, case-normalise and cast raw purchase lines. Nothing is dropped, imputed or recomputed.

    Missing columns are skipped and unknown string columns are only trimmed. Date and time are
    parsed only if both columns exist; each date uses the first matching format in
    ``date_layouts``. ``own_rules`` overrides the default rules for string columns.
    """
    # The parsers and title_case already trim their input.
    rules: dict[str, ColumnRule] = dict.fromkeys(
        purchases.TITLE_CASE_COLUMNS, text.title_case
    )
    rules["cep"] = lambda code: postal.format_postal_code(code.cast("string"))
    if has_columns(raw, "data", "hora"):
        rules |= {
            "data": partial(dates.first_date, layouts=date_layouts),
            "hora": dates.parse_time,
        }
    rules |= own_rules

    df = with_amounts(raw, parse_price)
    df = apply_to(
        df, text.trim, (c for c in columns.text_columns(df) if c not in rules)
    )
    for name, preprocess in {
        "status": standard_status,
        "produto": text.strip_special,
    }.items():
        if name not in own_rules:
            df = apply_to(df, preprocess, [name])
    return df.withColumns(
        {c: rule(col(c)) for c, rule in rules.items() if c in raw.columns}
    )


def product_name(raw_name: Column) -> Column:
    """Normalise a product name for fuzzy matching: trim it, then remove special characters."""
    return text.strip_special(text.trim(raw_name))


def standardize_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the export to a typed staging table partitioned by month, and return that table.

    The ``unreadable`` column lists the fields of each row that failed to parse. A rerun atomically
    overwrites only the month partitions it writes, and can be rolled back.
    """
    raw = read_export(spark, data_dir)
    not_null_flags = struct(*(isnotnull(name).alias(name) for name in PARSED_COLUMNS))
    parse_failures = (when(col(f"_given.{c}") & isnull(c), c) for c in PARSED_COLUMNS)
    typed_df = (
        standardize(raw.withColumn("_given", not_null_flags))
        .withColumn("unreadable", concat_ws(",", *parse_failures))
        .withColumn("sale_month", dates.month_label(col("data")))
        .drop("_given")
    )
    path = f"{resolve_output_dir(spark, output_dir)}/standardized"
    # Rebalance to avoid small files within each month and to split skewed months.
    PartitionedOutput(spark, path).replace(
        typed_df.hint("rebalance", "sale_month"), "sale_month"
    )
    return spark.read.schema(typed_df.schema).parquet(path).drop("sale_month")


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace of any kind from all string columns."""
    return columns.trim_strings(read_export(spark, data_dir))


def map_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map status synonyms to their canonical value and flag the recognised statuses."""
    canonical_status = text.lookup_standard_name(
        col("status"), purchases.STATUS_SYNONYMS
    )
    return (
        read_table(spark, data_dir, EXPORT)
        .withColumn("standard", canonical_status)
        .select(
            "line_id",
            coalesce("standard", "status").alias("status"),
            isnotnull("standard").alias("recognised"),
        )
    )


def map_synonyms_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise payment, country, state, brand and city using the synonym rules table."""
    df = read_export(spark, data_dir).select("line_id", *RULED_COLUMNS)
    return apply_rules(df, read_table(spark, data_dir, SYNONYM_RULES), RULED_COLUMNS)


def discover_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose synonyms from values that co-occur in a purchase and compare them to existing rules.

    These columns should be constant within a purchase, so this finds abbreviations such as "SP" for
    "São Paulo", which string similarity would miss.
    """
    proposals = propose_rules(
        read_export(spark, data_dir), purchases.PURCHASE_ID, AGREED_COLUMNS
    )
    classified_df = classify_proposals(
        proposals, read_table(spark, data_dir, SYNONYM_RULES)
    )
    return classified_df.withColumnRenamed("groups", "purchases")


def strip_special(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation and symbols from product names, keeping accented letters."""
    return _transform_export(spark, data_dir, produto=text.strip_special)


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert names, statuses and payment methods to title case."""
    return _transform_export(
        spark, data_dir, **dict.fromkeys(purchases.TITLE_CASE_COLUMNS, text.title_case)
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices with currency symbols and decimal commas using the classic rule."""
    return _transform_export(spark, data_dir, valor=numbers.parse_money)


def parse_money_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices, preserving minus signs and handling thousands separators."""
    return _transform_export(spark, data_dir, valor=numbers.parse_money_signed)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast quantity, shipping fee and total to numbers; invalid values become null."""
    return _transform_export(
        spark, data_dir, **dict.fromkeys(PLAIN_NUMBERS, numbers.to_number)
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ISO dates; other formats and invalid dates become null."""
    return _transform_export(spark, data_dir, data=dates.parse_date)


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise times to HH:mm:ss; invalid times become null."""
    return _transform_export(spark, data_dir, hora=dates.parse_time)


def parse_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both the date and time columns."""
    return _transform_export(
        spark, data_dir, data=dates.parse_date, hora=dates.parse_time
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date using the first matching format and flag ambiguous dates."""
    first_match = get("readings", 0)
    return (
        read_export(spark, data_dir)
        .withColumn("readings", dates.parse_date_candidates(col("data"), DATE_LAYOUTS))
        .select(
            "line_id",
            first_match["day"].alias("data"),
            first_match["layout"].alias("layout"),
            (array_size(array_distinct("readings.day")) > 1).alias("ambiguous"),
        )
    )


def format_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format postal codes as NNNNN-NNN."""
    return _transform_export(spark, data_dir, cep=postal.format_postal_code)


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast amounts to numbers, and status, postal code and payment to trimmed, non-null strings."""
    return columns.enforce_schema(
        read_export(spark, data_dir),
        numbers=purchases.AMOUNTS,
        texts=purchases.NON_NULL_TEXT_COLUMNS,
        null_text=purchases.NULL_TEXT,
    )


def upper_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export with upper-case column names, as used in delivered files."""
    return columns.upper_headers(read_table(spark, data_dir, EXPORT))


def _transform_export(
    spark: SparkSession, data_dir: str, /, **rules: ColumnRule
) -> DataFrame:
    transformed_columns = (rule(col(name)).alias(name) for name, rule in rules.items())
    return read_export(spark, data_dir).select("line_id", *transformed_columns)
