"""Write and read tables as folders of CSV files, in a dialect that round-trips values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwash.functions.numbers import plain_decimal
from ledgerwash.operators.columns import apply_to
from ledgerwash.sources.publishing import Output, publish

# Quotes are doubled rather than backslash-escaped, and surrounding whitespace is preserved. The
# default charToEscapeQuoteEscaping would drop a NUL before a quote, and the default lineSep would
# convert carriage returns inside values.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files with headers, replacing any previous output once all are written.

    Nulls and empty strings both become empty fields. Numbers never use scientific notation.
    """
    # Rename columns by position, since their names may be duplicated.
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    float_columns = (
        name for name, dtype in renamed_df.dtypes if dtype in ("float", "double")
    )
    output_df = apply_to(renamed_df, plain_decimal, float_columns).toDF(*df.columns)
    publish(output_df, folder, "csv", **_DIALECT, emptyValue="")


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output, applying ``schema`` by position. Empty fields become null."""
    reader = spark.read.options(**_DIALECT, multiLine=True, mode="FAILFAST")
    return reader.csv(Output(spark, folder).readable(), schema)
