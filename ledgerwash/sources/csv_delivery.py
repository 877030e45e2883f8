"""Read a delivery, a set of CSV files with their own headers, into one table of strings.

Spark's CSV reader applies one header to all files by position and silently repairs malformed
records. This reader instead maps fields by header name, rejects invalid files, and accounts for
every record. All values remain strings to preserve leading zeros.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    lower,
    regexp_replace,
    signum,
    transform,
    when,
)

from ledgerwash.functions.columns import first_matching_label, quoted
from ledgerwash.operators.columns import InputError
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import stage, materialize
from ledgerwash.settings import Setting
from ledgerwash.sources.csv_files import (
    EXTENSION,
    find_files,
    is_uncommitted,
    read_lines,
)
from ledgerwash.sources.csv_records import assemble_records
from ledgerwash.sources.csv_syntax import field_count, null_if_token, split_fields

# File validation verdicts.
OK = "ok"
BAD_NAME = "bad_name"
BAD_HEADER = "bad_header"
UNCOMMITTED = "uncommitted"

# Record parse states.
COMPLETE = "complete"
SHORT = "short"
MALFORMED = "malformed"
UNREAD = "unread"

_LEADING_BYTE_ORDER_MARK = "\\A\ufeff"
# Above this many distinct header names, the files are assumed not to be tabular and the job fails.
MAX_COLUMNS = Setting("spark.ledgerwash.mostColumns", 10_000)


@dataclass(frozen=True)
class Delivery:
    """The result of parsing a set of CSV files.

    ``files`` has file_name, verdict and missing_columns. ``records`` has file_name, record_id,
    part_of, state, raw_text (for malformed records only) and the ``columns``. Headers may contain
    arbitrary text, so unrequested columns get generated aliases. ``extras`` maps these aliases to
    the original names, sorted by original name. If the files were read from a path, ``manifest``
    has the file_name and size of every file found there.
    """

    columns: Sequence[str]
    extras: Mapping[str, str]
    files: DataFrame
    records: DataFrame
    manifest: DataFrame | None = None

    def staged(self) -> "Delivery":
        """Stage the parsed records eagerly, so that repeated reads don't parse them again."""
        return replace(self, records=stage(self.records))

    def rows(self) -> DataFrame:
        """Return file_name, record_id and the data columns for valid records in accepted files."""
        valid_df = self.records.where(col("state").isin(COMPLETE, SHORT))
        return valid_df.select("file_name", "record_id", *map(quoted, self.columns))

    def malformed_records(self) -> DataFrame:
        """Return file_name, record_id and raw_text for records with bad quoting or too many fields.

        Continuation lines of a malformed record are included, with its record_id as part_of.
        """
        malformed_df = self.records.where(col("state") == MALFORMED)
        return malformed_df.select("file_name", "record_id", "raw_text", "part_of")

    def refused_files(self) -> DataFrame:
        """Return files that are misnamed, uncommitted or have a bad header (see missing_columns)."""
        missing_columns = when(col("verdict") == BAD_HEADER, col("missing_columns"))
        return self.files.where(col("verdict") != OK).withColumn(
            "missing_columns", missing_columns
        )

    def validation(self) -> DataFrame:
        """Return each file's verdict and record count, plus malformed/short counts if accepted."""
        records_df = self.records.where(isnull("part_of"))
        counts_df = records_df.groupBy("file_name").agg(
            count("*").alias("records"),
            count_if(col("state") == MALFORMED).alias("malformed_records"),
            count_if(col("state") == SHORT).alias("short_records"),
        )
        counts_if_accepted = {
            name: when(col("verdict") == OK, col(name))
            for name in ("malformed_records", "short_records")
        }
        return (
            self.files.join(counts_df, "file_name", "left")
            .fillna(0)
            .withColumns(counts_if_accepted)
        )


def read_delivery(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    required: Sequence[str],
    **options: bool,
) -> Delivery:
    """Read UTF-8 CSV files from a file path, folder or glob pattern; see ``parse_delivery``."""
    tree, files = find_files(spark, path)
    delivery = parse_delivery(
        assemble_records(read_lines(tree, files)), columns, required, **options
    )
    return replace(delivery, manifest=files.frame)


def parse_delivery(
    records: DataFrame,
    columns: Sequence[str],
    required: Sequence[str],
    *,
    keep_unknown: bool = False,
    ignore_case: bool = False,
) -> Delivery:
    """Parse the raw records returned by ``assemble_records``.

    Empty records are skipped. Missing columns, missing trailing fields and null tokens become
    null. Unknown columns are dropped, unless ``keep_unknown`` retains them as the delivery's
    extras. With ``ignore_case``, headers are lowercased.
    """
    files = materialize(_files(records, required, ignore_case))
    extras = _unknown_columns(files.frame, columns) if keep_unknown else {}
    selected_names = lit([*columns, *extras.values()]).cast("array<string>")
    positions = transform(
        selected_names, lambda name: array_position("names", name).cast("int") - 1
    )
    layouts = files.select(
        "file_name",
        "verdict",
        array_size("names").alias("width"),
        positions.alias("positions"),
    )
    data_df = records.where("raw_text != '' AND NOT is_header")

    text, state = col("raw_text"), col("state")
    missing_field_count = when(isnull("part_of"), col("width") - field_count(text))
    state_by_width = get(
        lit([COMPLETE, SHORT]), signum(missing_field_count).cast("int")
    )
    parse_state = coalesce(
        when(col("verdict") != OK, UNREAD), state_by_width, lit(MALFORMED)
    )
    values = transform(
        "positions", lambda position: null_if_token(get("fields", position))
    )
    columns = [*columns, *extras]
    parsed_df = (
        join_lookup(data_df, layouts, ["file_name"], row_id="record_id")
        .withColumn("state", parse_state)
        .withColumn("fields", when(state.isin(COMPLETE, SHORT), split_fields(text)))
        .withColumn("values", values)
        .select(
            *("file_name", "record_id", "part_of", "state"),
            when(state == MALFORMED, text).alias("raw_text"),
            *(get("values", index).alias(name) for index, name in enumerate(columns)),
        )
    )
    verdicts_df = files.frame.select("file_name", "verdict", "missing_columns")
    return Delivery(columns, extras, verdicts_df, parsed_df)


def _files(records: DataFrame, required: Sequence[str], ignore_case: bool) -> DataFrame:
    """Return one row per file with its validation verdict and header column names."""
    header = regexp_replace("raw_text", _LEADING_BYTE_ORDER_MARK, "")
    missing_columns = array_except(lit(list(required)).cast("array<string>"), "names")
    rejection_rules = [
        (BAD_NAME, ~col("file_name").endswith(EXTENSION)),
        (UNCOMMITTED, is_uncommitted(col("file_name")) & (col("raw_text") == "")),
        (BAD_HEADER, (array_size(missing_columns) > 0) | (array_size("names") == 0)),
    ]
    return (
        records.where("is_header")
        .withColumn("header", lower(header) if ignore_case else header)
        .withColumn("names", _header_names(col("header")))
        .select(
            "file_name",
            first_matching_label(rejection_rules, OK).alias("verdict"),
            array_join(missing_columns, ",").alias("missing_columns"),
            "names",
        )
    )


def _header_names(header: Column) -> Column:
    is_valid = (header != "") & field_count(header).isNotNull()
    return when(is_valid, split_fields(header)).otherwise(array())


def _unknown_columns(
    files_df: DataFrame, known_columns: Sequence[str]
) -> dict[str, str]:
    names_df = files_df.where(col("verdict") == OK).select(explode("names")).distinct()
    limit = MAX_COLUMNS.of(files_df.sparkSession)
    header_names = {row[0] for row in names_df.take(limit + 1)}
    if len(header_names) > limit:
        raise InputError(
            f"The headers name more than {limit} columns; see {MAX_COLUMNS.name}."
        )
    return {
        f"_extra_{n}": name
        for n, name in enumerate(sorted(header_names - set(known_columns)))
    }
