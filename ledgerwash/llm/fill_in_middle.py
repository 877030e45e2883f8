"""Fill-in-the-middle (FIM) transformation for left-to-right models (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix at two unit boundaries, and the middle is moved to
the end. Cut points are sampled as boundary ranks, then converted to byte offsets by a ``RankIndex``
over all boundaries in a chunk of texts. Python returns only the offsets; Spark slices and
concatenates the texts. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from enum import StrEnum
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from ledgerwash.functions.columns import quoted
from ledgerwash.llm.arrays import chunk_bounds, flatten_bytes
from ledgerwash.llm.documents import (
    ID,
    TEXT,
    limit_arrow_batch_size,
    text_bytes,
    text_or_empty,
)
from ledgerwash.llm.rank_index import RankIndex

PLAIN, PSM, SPM = "plain", "psm", "spm"

_CUT_FIELDS = (
    "n_units",
    "prefix_units",
    "middle_units",
    "prefix_bytes",
    "middle_bytes",
)
_OUTPUT_COLUMNS = ("n_units", "form", "prefix_units", "middle_units", "output")


class SplitUnit(StrEnum):
    """Split granularity. Words include their trailing whitespace, and lines their line feed."""

    CODE_POINT = "code_point"
    WORD = "word"
    LINE = "line"


@dataclass(frozen=True)
class Sentinels:
    """Tokens preceding the three parts. They must not overlap, so no cut creates a spurious one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        tails = (token[start:] for token in tokens for start in range(1, len(token)))
        has_overlap = any(
            token.startswith(tail) for tail, token in product(tails, tokens)
        )
        if has_overlap or any(a in b for a, b in permutations(tokens, 2)):
            raise ValueError(
                f"The sentinels {tokens} can't be told apart in every text."
            )


DEFAULT_SENTINELS = Sentinels()


def rearrange_for_infilling(
    documents: DataFrame,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    unit: SplitUnit | str = SplitUnit.CODE_POINT,
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Apply FIM, adding or overwriting n_units, form, prefix_units, middle_units and output.

    About ``percent`` of the texts are rearranged: ``spm_percent`` of those as suffix, prefix,
    middle (form "spm") and the others as prefix, suffix, middle ("psm"). The rest are "plain": the
    output is the original text and both lengths are null. All randomness is derived from the
    SHA-256 of "seed:doc_id", so reruns and task retries are deterministic. Use a different seed
    for each epoch.

    All rows are kept, including duplicates, and cut points can fall anywhere even in long texts.
    Equal cut points produce an empty middle. Null text is treated as empty. Empty texts, texts
    containing a sentinel and rows with a null id stay plain. Empty input returns an empty result.
    """
    digest = sha2(concat(lit(f"{seed}:"), col(ID).cast("string")), 256)
    draws = [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    text = text_or_empty()
    is_eligible = (text != "") & ~greatest(*map(text.contains, astuple(sentinels)))
    fim_form = when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM)
    cuts = _make_cut_udf(SplitUnit(unit))(
        text.cast("binary"), *(coalesce(d, lit(0)) for d in draws[:2])
    )
    with_cuts = limit_arrow_batch_size(documents).select(
        struct(*map(quoted, documents.drop(*_OUTPUT_COLUMNS).columns)).alias("row"),
        text_bytes(),
        when(is_eligible & (draws[2] % 100 < percent), fim_form)
        .otherwise(PLAIN)
        .alias("form"),
        cuts.alias("cuts"),
    )
    is_fim = col("form") != PLAIN
    return with_cuts.select(
        *("row.*", "cuts.n_units", "form"),
        *(
            when(is_fim, col(f"cuts.{c}")).alias(c)
            for c in ("prefix_units", "middle_units")
        ),
        _format_output(sentinels).cast("string").alias("output"),
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = DEFAULT_SENTINELS
) -> Column:
    """Reconstruct the original text from a FIM output of the given form."""

    def extract(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = substring_index(output, middle, -1)
    return (
        when(
            form == PSM,
            concat(extract(prefix, suffix), middle_text, extract(suffix, middle)),
        )
        .when(
            form == SPM,
            concat(extract(prefix, middle), middle_text, extract(suffix, prefix)),
        )
        .otherwise(output)
    )


def _format_output(sentinels: Sentinels) -> Column:
    text, form = col(TEXT), col("form")
    start, length = (
        col(f"cuts.{name}").cast("int") for name in ("prefix_bytes", "middle_bytes")
    )
    prefix = (lit(sentinels.prefix.encode()), substring(text, 1, start))
    middle = (lit(sentinels.middle.encode()), substring(text, start + 1, length))
    suffix = (lit(sentinels.suffix.encode()), substr(text, start + length + 1))
    return (
        when(form == PSM, concat(*prefix, *suffix, *middle))
        .when(form == SPM, concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )


def _make_cut_udf(unit: SplitUnit):
    """Build an Arrow UDF mapping a UTF-8 text and two random draws to a ``_CUT_FIELDS`` struct."""

    def compute_cuts(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.stack([first_draws.to_numpy(), second_draws.to_numpy()])
        empty = np.empty((len(_CUT_FIELDS), 0), np.int64)
        fields = np.hstack([empty, *_compute_cuts_by_chunk(texts, draws, unit)])
        return pa.StructArray.from_arrays(list(fields), names=_CUT_FIELDS)

    return arrow_udf(compute_cuts, ", ".join(f"{name} bigint" for name in _CUT_FIELDS))


def _compute_cuts_by_chunk(
    texts: pa.Array, draws: np.ndarray, unit: SplitUnit
) -> Iterator[np.ndarray]:
    for start, end in chunk_bounds(texts):
        data, text_offsets = flatten_bytes(texts[start:end])
        boundaries = _find_unit_boundaries(data, text_offsets, unit)
        text_ranks = np.searchsorted(boundaries, text_offsets)
        index = RankIndex(boundaries)
        n_units = np.diff(text_ranks)
        ranks = np.sort(draws[:, start:end] % (n_units + 1), axis=0)
        offsets = index.offsets(text_ranks[:-1] + ranks) - text_offsets[:-1]
        yield np.vstack(
            [n_units, *(np.diff(ends, axis=0, prepend=0) for ends in (ranks, offsets))]
        )


def _find_unit_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, unit: SplitUnit
) -> np.ndarray:
    """Return the byte offsets of all unit boundaries in a buffer of concatenated texts."""
    is_boundary = np.zeros(len(data) + 1, bool)
    if unit == SplitUnit.CODE_POINT:
        is_boundary[:-1] = data & 0xC0 != 0x80
    elif unit == SplitUnit.WORD:
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        is_boundary[1:-1] = is_space[:-1] & ~is_space[1:]
    else:
        is_boundary[1:] = data == ord("\n")
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
