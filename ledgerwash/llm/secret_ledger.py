"""Incremental secret scanning across all file versions, scanning each distinct text only once.

Texts are keyed by SHA-256 and rules by a hash of their definition. The ledger stores the result for
each (text, rule) pair, including pairs with no findings. A scan processes only the pairs missing
from the ledger, then joins the findings back to every path and version containing the text. New
versions therefore require scanning only new texts, and changing a rule reruns only that rule.

Uses only built-in Spark functions; no Python runs on the executors.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from ledgerwash.functions.columns import quoted
from ledgerwash.llm.documents import ID, TEXT, text_or_empty, join_results
from ledgerwash.llm.spans import complement_spans, merge_spans
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import Stored, materialize, workspace
from ledgerwash.settings import BROADCAST_BYTES
from ledgerwash.sources.batches import AppendTable

REDACTED = "[REDACTED]"

_BLOCK_LENGTH = 256
_LEDGER_KEYS = ["blob", "rule_version"]
_LEDGER_SCHEMA = (
    "blob binary, rule_version bigint, spans array<struct<start: int, end: int>>"
)
_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a kind of secret and a Java regex that must not match the empty string.

    In each leftmost, non-overlapping match, ``group`` captures the secret and must end where the
    match ends. Secrets with at least ``min_length`` characters are reported as findings. A finding
    covers only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> int:
        """A 64-bit hash of the rule definition, which changes whenever the rule does."""
        # Omit whole_match when false, as existing ledgers hash only the other four fields.
        definition = astuple(self) if self.whole_match else astuple(self)[:-1]
        digest = hashlib.sha256(repr(definition).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Match a PEM private key from its BEGIN line to its END line, regardless of content. If the next
# marker is not that END line, the key is truncated. In that case, match the following header lines
# and base64 data, allowing for quoting and escaping, up to the first ordinary word.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_TO_KEY_END = rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_LABEL}"
_KEY_GAP = r"""(?:[\s"'`,#>*]|\\++[nrt]|\\(?=[\s/"']))*+"""
_KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\n\r\\]*+"
_KEY_DATA = r"(?![A-Z]?[a-z]{0,15}+[ ,.:;!?])[A-Za-z0-9+/=]++"
_PRIVATE_KEY = rf"-----BEGIN {_KEY_LABEL}(?:{_TO_KEY_END}|(?:{_KEY_GAP}(?:{_KEY_HEADER}|{_KEY_DATA}))*+)"

# PEM private keys, JSON web tokens, and passwords in URLs.
FORMAT_RULES = (
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """A ledger of scan results in ``folder``, resumed if it exists. Supports one writer at a time.

    Methods take a DataFrame of file versions with a ``text`` column. Null text is treated as empty,
    long texts are scanned in full, and empty input gives an empty result. Findings are keyed by
    content, so duplicate rows and rows with null or duplicate IDs all receive their findings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self._table = AppendTable(spark, folder, _LEDGER_SCHEMA)
        self._rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules]).cast(
            "array<bigint>"
        )

    def scan(
        self, versions: DataFrame, location_cols: Sequence[str] = (ID,)
    ) -> DataFrame:
        """Update the ledger and add or replace the ``findings`` column.

        Findings are (kind, start, end) in code points, end-exclusive, ordered by start and then by
        rule. ``location_cols`` lists the columns that locate a text, such as path and commit.
        """
        self.update(versions, location_cols)
        kinds = lit([rule.kind for rule in self._rules])
        rule_index = array_position(self._versions, col("rule_version")).cast("int") - 1
        ordered = sort_array(collect_list(struct("start", "rule", "end")))
        findings = transform(
            ordered, lambda f: struct(kinds[f["rule"]], f["start"], f["end"])
        )
        blob_findings = materialize(
            self._entries()
            .select("blob", rule_index.alias("rule"), inline("spans"))
            .groupBy("blob")
            .agg(findings.cast(_FINDINGS_TYPE).alias("findings"))
        )
        findings_or_empty = coalesce("findings", array().cast(_FINDINGS_TYPE))
        return _join_findings(versions, blob_findings, location_cols).withColumn(
            "findings", findings_or_empty
        )

    def update(self, versions: DataFrame, location_cols: Sequence[str] = (ID,)) -> int:
        """Scan the (text, rule) pairs missing from the ledger and return their count."""
        location_hash = xxhash64(*map(quoted, location_cols)).alias("holder")
        texts = versions.select(
            _blob_digest().alias("blob"), location_hash, text_or_empty().alias(TEXT)
        )
        with workspace(versions.sparkSession):
            return self._record_unseen(texts)

    def _record_unseen(self, texts: DataFrame) -> int:
        # Pick one source location per text to avoid shuffling duplicate content.
        blobs = texts.groupBy("blob").agg(
            F.min("holder").alias("supplier"), (count("*") > 1).alias("has_copies")
        )
        seen = (
            self._entries()
            .groupBy("blob")
            .agg(collect_set("rule_version").alias("seen"))
        )
        unseen = array_except(self._versions, coalesce("seen", array())).alias("unseen")
        is_exception = (col("has_copies") | isnotnull("seen")).alias("is_exception")
        is_pending = array_size("unseen") > 0
        scan_plan = materialize(
            blobs.join(seen, "blob", "left").select(
                "blob", "supplier", unseen, is_exception
            ),
            pairs=F.sum(array_size("unseen")),
            pending=count_if(is_pending),
            exceptions=count_if("is_exception"),
        )
        if not scan_plan.metrics["pending"]:
            return 0

        # Join against the smaller lookup: either the pending blobs or, as in an initial scan, the
        # exceptions to scanning with every rule (duplicated or previously scanned blobs).
        is_mostly_new = scan_plan.metrics["exceptions"] < scan_plan.metrics["pending"]
        lookup = scan_plan.frame.where("is_exception" if is_mostly_new else is_pending)
        pending_texts = (
            join_lookup(
                texts,
                lookup,
                ["blob"],
                "left" if is_mostly_new else "inner",
                row_id="holder",
            )
            .where("supplier IS NULL OR supplier = holder")
            .withColumn("unseen", coalesce("unseen", self._versions))
        )
        self._table.write(
            _locate_matches(self._matches(pending_texts)), self._table.next_batch()
        )
        return scan_plan.metrics["pairs"]

    def _entries(self) -> DataFrame:
        return self._table.read().where(
            array_contains(self._versions, col("rule_version"))
        )

    def _matches(self, pending_texts: DataFrame) -> DataFrame:
        """Return a row per match of each unscanned pair, in order, or a null match if it has none."""
        results = []
        for rule in self._rules:
            version = lit(rule.version).cast("bigint")
            result = struct(
                version.alias("rule_version"), _measure_matches(rule).alias("matches")
            )
            results.append(when(array_contains("unseen", version), result))
        pairs = pending_texts.select("blob", inline(array_compact(array(*results))))
        return pairs.select(
            *_LEDGER_KEYS, posexplode_outer("matches").alias("number", "match")
        )


def redact(scanned: DataFrame, mark: str = REDACTED) -> DataFrame:
    """Replace each contiguous span covered by ``findings`` with ``mark``, and drop that column.

    Rows without findings, including those with null text, are otherwise unchanged.
    """
    columns = [quoted(name) for name in scanned.drop("findings").columns]
    # substring scans from the start of the string, so split long texts into blocks first.
    blocks = regexp_extract_all(TEXT, lit(f"(?s).{{1,{_BLOCK_LENGTH}}}"), 0)
    prepared = scanned.select(
        struct(*columns).alias("row"),
        sort_array(col("findings.start")).alias("starts"),
        sort_array(col("findings.end")).alias("ends"),
        when(array_size("findings") > 0, blocks).alias("blocks"),
    ).withColumn("covered", merge_spans(col("starts"), col("ends")))

    def extract_segment(gap: Column) -> Column:
        first, last = (
            (gap[bound] / _BLOCK_LENGTH).cast("int") for bound in ("start", "end")
        )
        block_text = array_join(F.slice("blocks", first + 1, last - first + 1), "")
        return substring(
            block_text, gap["start"] % _BLOCK_LENGTH + 1, gap["end"] - gap["start"]
        )

    gaps = complement_spans(col("covered"), array_size("blocks") * _BLOCK_LENGTH)
    redacted = when(
        isnotnull("blocks"), array_join(transform(gaps, extract_segment), mark)
    )
    row = col("row").withField(TEXT, coalesce(redacted, f"row.{TEXT}"))
    return prepared.select(row.alias("row")).select("row.*")


def _join_findings(
    versions: DataFrame, blob_findings: Stored, location_cols: Sequence[str]
) -> DataFrame:
    """Join findings, preferring ID if too large to broadcast, to avoid shuffling ID-bucketed texts."""
    if blob_findings.size > BROADCAST_BYTES.of(versions.sparkSession) and list(
        location_cols
    ) == [ID]:
        ambiguous_ids = (
            versions.select(ID).groupBy(ID).count().where(f"count > 1 OR {ID} IS NULL")
        )
        if ambiguous_ids.isEmpty():
            id_to_blob = versions.select(ID, _blob_digest().alias("blob"))
            return join_results(
                versions,
                join_lookup(id_to_blob, blob_findings, ["blob"], "inner").drop("blob"),
            )
    return join_results(versions, blob_findings, key=_blob_digest())


def _blob_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _measure_matches(rule: SecretRule) -> Column:
    """Return each match's end offset from the previous match's end, and its finding length, if any."""
    text, pattern = col(TEXT), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def measure_match(part: Column) -> Column:
        end_delta = F.length(part["gap"]) + F.length(part["whole"])
        length = F.length(part["secret"])
        span_length = F.length(part["whole"]) if rule.whole_match else length
        finding_length = when(length >= rule.min_length, span_length)
        return struct(end_delta.alias("advance"), finding_length.alias("length"))

    measurements = transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), measure_match
    )
    return when(text.rlike(rule.pattern), measurements)


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Convert matches to ledger entries, computing end offsets as a running sum of ``advance``."""
    length = col("match.length")
    window = Window.partitionBy(*_LEDGER_KEYS).orderBy("number")
    span = struct((col("end") - length).alias("start"), "end")
    return (
        matches.distinct()
        .withColumn("end", F.sum("match.advance").over(window).cast("int"))
        .groupBy(*_LEDGER_KEYS)
        .agg(collect_list(when(length.isNotNull(), span)).alias("spans"))
    )
