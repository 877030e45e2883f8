"""A persistent positional inverted index for phrase and proximity search over a corpus.

Each word of each document is stored as a posting (term, doc_id, position). Postings are sharded by
document and sorted by term, so even the most frequent term's posting list is evenly distributed
across shards, and phrases can be matched within each shard. Building the index shuffles the texts
once; a search shuffles only the data around its candidates.

A search subtracts each term's offset in the phrase from its posting positions and intersects the
adjusted posting lists of the rarest terms. The longer lists are checked only at the few remaining
candidate positions. The implementation uses only built-in Spark functions.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    array_size,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from ledgerwash.llm.documents import ID, TEXT, deduplicate_by_id, text_or_empty
from ledgerwash.llm.sharded import Sharding
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.scratch import Stored, stage, materialize
from ledgerwash.settings import SHUFFLE_PARTITIONS, Setting
from ledgerwash.sources.files import list_committed_folders

# Text bytes per shard, sized so that a task can sort the shard's postings in memory.
SHARD_BYTES = 12 * 2**20
RAREST_TERMS = 2

# A word is a run of ASCII letters, digits and any non-ASCII characters. Java matches a class of
# single characters with one table lookup, which is several times faster than a class of ranges.
_WORD = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Words are never empty, so the empty term marks a document's end. Its position is the word count.
_END_MARK = ""

_POSTING = f"term bigint, {ID} bigint, position int"
_FOLDER_PREFIX = "shards="
_MOST_SHARDS = Setting("spark.sql.sources.bucketing.maxBuckets", 100_000)
# Delta encoding is the most compact and fastest option for sorted integers.
_DELTA_ENCODED = {"parquet.enable.dictionary": False, "parquet.writer.version": "v2"}
# Candidates are verified against postings in blocks of 2**6 words (the "stretch" column).
_STRETCH_BITS = 6


def extract_terms(text: Column) -> Column:
    """Return a text's terms in order: 64-bit hashes of its words, with A to Z lowercased."""
    return transform(_words(text), _hash_term)


@dataclass(frozen=True)
class PositionalIndex:
    """An index written by ``build_index``, reusable across searches."""

    postings: DataFrame

    def word_counts(self) -> DataFrame:
        """Return doc_id and n_words for each indexed document."""
        end_markers = self.postings.where(col("term") == _hash_term(lit(_END_MARK)))
        return end_markers.select(ID, col("position").cast("bigint").alias("n_words"))

    def search(
        self, phrases: DataFrame, slop: int = 0, num_rarest: int = RAREST_TERMS
    ) -> DataFrame:
        """Find every occurrence of the phrases, as (phrase, doc_id, start, end, gaps).

        ``phrases`` has a unique integer ``phrase`` and ``terms`` from ``extract_terms``. A match
        contains all the terms in order, with at most ``slop`` intervening words in total. ``gaps``
        counts those words, so it is 0 for an exact match. Each start is reported once, with its
        nearest end (exclusive). A phrase with no terms has no matches.

        The posting lists of the ``num_rarest`` least frequent terms are intersected in full. This
        parameter affects only performance, not the result.
        """
        if slop < 0 or not 1 <= num_rarest < 63:
            raise ValueError(
                f"A slop of {slop} and {num_rarest} rarest terms describe no search."
            )
        queries = materialize(
            phrases.select("phrase", "terms"), longest=F.max(array_size("terms"))
        )
        lists = self._lists_of(queries.frame.select(explode("terms").alias("term")))
        term_counts = materialize(lists.groupBy("term").count())
        probes = materialize(
            _expand_offsets(_rarest_terms(queries, term_counts, num_rarest), slop)
        )
        candidates = stage(
            _intersect_postings(self._lists_of(probes.frame), probes, term_counts)
        )

        nearby = _nearby_postings(
            lists, candidates, queries.metrics["longest"] or 0, slop
        )
        with_blocks = candidates.withColumn(
            "stretch", shiftright("anchor", _STRETCH_BITS)
        )
        with_postings = with_blocks.join(nearby.hint("merge"), [ID, "stretch"])
        return (
            join_lookup(with_postings, queries, ["phrase"], "inner")
            .select("phrase", ID, inline(_occurrences(slop)))
            .where(col("gaps") <= slop)
            .distinct()
        )

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return join_lookup(
            self.postings, terms.select("term").distinct(), ["term"], "left_semi"
        )


def build_index(
    documents: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES
) -> PositionalIndex:
    """Index every word of the documents into ``folder``, which must not already contain an index.

    A null text has no words, and long texts are indexed in full. Rows with a null id are dropped,
    the rest are deduplicated by id (see ``deduplicate_by_id``), and other columns are ignored.
    Empty input produces an empty index.
    """
    spark = documents.sparkSession
    if list_committed_folders(spark, f"{folder}/{_FOLDER_PREFIX}*"):
        raise FileExistsError(f"{folder} already holds an index.")
    texts = deduplicate_by_id(
        documents.select(col(ID).cast("bigint"), text_or_empty().alias(TEXT))
    )
    required_shards = math.ceil(
        (texts.agg(F.sum(octet_length(TEXT))).first()[0] or 0) / shard_bytes
    )
    shards = min(
        max(required_shards, SHUFFLE_PARTITIONS.of(spark)), _MOST_SHARDS.of(spark)
    )

    words = posexplode(array_append(_words(col(TEXT)), _END_MARK)).alias(
        "position", "word"
    )
    postings = (
        texts.repartition(shards, ID)
        .select(ID, words)
        .select(_hash_term(col("word")).alias("term"), ID, "position")
    )
    # Presorting on one integer column uses radix sort and leaves no work for the writer's much
    # slower sort by shard and term. Observing the row count stops the optimizer from removing it.
    sorted_postings = postings.sortWithinPartitions("term").observe(
        "postings", count("*")
    )
    _postings_sharding(shards).write(
        sorted_postings, f"{folder}/{_FOLDER_PREFIX}{shards}", **_DELTA_ENCODED
    )
    return open_index(spark, folder)


def open_index(spark: SparkSession, folder: str) -> PositionalIndex:
    """Open the committed index in ``folder``, ignoring interrupted builds."""
    committed = list_committed_folders(spark, f"{folder}/{_FOLDER_PREFIX}*")
    if not committed:
        raise FileNotFoundError(f"{folder} holds no finished index.")
    sharding = _postings_sharding(int(committed[0].removeprefix(_FOLDER_PREFIX)))
    return PositionalIndex(sharding.read(spark, f"{folder}/{committed[0]}"))


def _postings_sharding(shards: int) -> Sharding:
    return Sharding(_POSTING, shards, shard_by=ID, sort_by="term")


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _hash_term(word: Column) -> Column:
    # lower() would also change non-ASCII letters, and translate() is too slow to run on every word.
    case_folded = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.length(word) == octet_length(word)
    return xxhash64(when(is_ascii, lower(word)).otherwise(case_folded))


def _rarest_terms(phrases: Stored, term_counts: Stored, num_rarest: int) -> DataFrame:
    """Select each phrase's rarest terms, one per row, skipping phrases with an unindexed term.

    Each term gets its own ``bit`` in the ``all_bits`` mask. The last, with the longest posting
    list, is the anchor. ``side`` is 1, 0 or -1 for a term before, at or after the anchor.
    """
    length = array_size("terms").alias("length")
    phrase_terms = phrases.frame.select(
        "phrase", length, posexplode("terms").alias("offset", "term")
    )
    by_frequency = sort_array(collect_list(struct("count", "offset", "term")))
    return (
        join_lookup(phrase_terms, term_counts, ["term"], "inner")
        .groupBy("phrase", "length")
        .agg(
            F.slice(by_frequency, 1, num_rarest).alias("chosen"),
            count("*").alias("present"),
        )
        .where("present = length")
        .select("phrase", "chosen", posexplode("chosen").alias("rank", "own"))
        .selectExpr(
            *("own.term", "phrase", "own.offset", "shiftleft(1L, rank) AS bit"),
            "shiftleft(1L, array_size(chosen)) - 1 AS all_bits",
            "CAST(sign(element_at(chosen, -1).offset - own.offset) AS INT) AS side",
        )
    )


def _expand_offsets(terms: DataFrame, slop: int) -> DataFrame:
    """Expand each term into one row per offset that the slop allows, relative to the anchor.

    Intervening words only shift later terms right, so a term can only move away from the anchor.
    """
    shifted = terms.withColumn("shift", explode(sequence(lit(0), col("side") * slop)))
    return shifted.withColumn("offset", expr("offset - shift")).drop("shift", "side")


def _intersect_postings(
    lists: DataFrame, terms: Stored, term_counts: Stored
) -> DataFrame:
    """Intersect the offset-adjusted posting lists to get (phrase, doc_id, anchor) candidates."""
    return (
        join_lookup(lists, terms, ["term"], "inner", sizes=term_counts.frame)
        .groupBy(ID, "phrase", "all_bits", expr("position - offset").alias("anchor"))
        .agg(bit_or("bit").alias("bits"))
        .where("bits = all_bits AND anchor >= 0")
        .select("phrase", ID, "anchor")
    )


def _nearby_postings(
    lists: DataFrame, candidates: DataFrame, longest: int, slop: int
) -> DataFrame:
    """Build a position-to-term map (term_at) covering the possible matches of each anchor block."""
    max_span = longest + slop
    bounds = candidates.groupBy(ID).agg(
        (F.min("anchor") - slop).alias("first"),
        (F.max("anchor") + max_span).alias("last"),
    )
    position = col("position")
    block_range = (
        shiftright(bound, _STRETCH_BITS)
        for bound in (position - max_span, position + slop)
    )
    return (
        lists.join(bounds.hint("shuffle_hash"), ID)
        .where(position.between(col("first"), col("last")))
        .withColumn("stretch", explode(sequence(*block_range)))
        .groupBy(ID, "stretch")
        .agg(map_from_entries(collect_list(struct(position, "term"))).alias("term_at"))
    )


def _occurrences(slop: int) -> Column:
    """Return (start, end, gaps) for each start an anchor allows. A missing term makes end null."""
    terms, anchor = col("terms"), col("anchor")

    def find_positions(term: Column, min_position: Column) -> Column:
        allowed = sequence(min_position, min_position + slop)
        return F.filter(
            allowed, lambda position: try_element_at("term_at", position) == term
        )

    def match_phrase(start: Column) -> Column:
        end = aggregate(
            terms, start, lambda pos, term: array_min(find_positions(term, pos)) + 1
        )
        gaps = end - start - array_size(terms)
        return struct(start.alias("start"), end.alias("end"), gaps.alias("gaps"))

    return transform(find_positions(get(terms, 0), anchor - slop), match_phrase)
