"""Detect CSV record boundaries in parallel within a file.

The parser starts each line in one of three states: outside a record, inside a quoted field, or
skipping the rest of a malformed record. Here a record is malformed if a multiline quoted field is
unterminated or has text after its closing quote. It ends before the next line that starts a
well-formed record with the same field count as the header.

Each line is encoded as two scan results, one starting outside quotes and one inside, and lines are
grouped into blocks. A block behaves like one long line, so per-block summaries are enough to derive
each block's lookahead and entry state. The result is independent of block size.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, lit

from ledgerwash.sources.csv_syntax import BADLY_CLOSED, COMMA, FLAWED, EMPTY_SCAN, OPEN

_OUTSIDE, _INSIDE, _SKIPPING = _STATES = range(3)
_END_OF_FILE = BADLY_CLOSED | FLAWED

_BLOCK_KEYS = ["file_name", "first_line"]
_BLOCK_SCHEMA = "file_name string, first_line bigint"


def find_multiline_records(
    blocks_df: DataFrame, has_multiblock_files: bool
) -> DataFrame:
    """Return (file_name, line, record_id, is_skipped) for each line of a multiline record.

    ``blocks_df`` has file_name, first_line and per-line scan results in the arrays outside and
    inside. ``has_multiblock_files`` indicates whether any file has more than one block.
    """
    if has_multiblock_files:
        summaries_df = _apply_per_block(
            blocks_df, _summary, "outside bigint, inside bigint"
        )
        lookahead_df = _apply_per_file(
            summaries_df, _look_ahead, "ahead bigint, header bigint"
        )
        blocks_df = blocks_df.join(lookahead_df, _BLOCK_KEYS)
        transitions_df = _apply_per_block(
            blocks_df,
            _compute_block_transitions,
            "states array<bigint>, starts array<bigint>",
        )
        blocks_df = blocks_df.join(
            _apply_per_file(
                transitions_df, _propagate_states, "state bigint, record_id bigint"
            ),
            _BLOCK_KEYS,
        )
    else:
        defaults = dict(
            ahead=_END_OF_FILE, header=EMPTY_SCAN, state=_OUTSIDE, record_id=0
        )
        blocks_df = blocks_df.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )

    has_open_quote = exists("outside", lambda scan: scan.bitwiseAND(OPEN) != 0)
    candidates_df = blocks_df.where(has_open_quote | (col("state") != _OUTSIDE))
    multiline_df = _apply_per_block(
        candidates_df,
        _extract_multiline_rows,
        "line bigint, record_id bigint, is_skipped boolean",
    )
    return multiline_df.drop("first_line")


def _apply_per_block(
    blocks_df: DataFrame, func: Callable[[Any], dict], schema: str
) -> DataFrame:
    def apply(pdfs: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (block for pdf in pdfs for block in pdf.itertuples()):
            block_key = {"file_name": block.file_name, "first_line": block.first_line}
            yield pd.DataFrame(block_key | func(block))

    return blocks_df.mapInPandas(apply, f"{_BLOCK_SCHEMA}, {schema}")


def _apply_per_file(
    summaries: DataFrame, func: Callable[[pd.DataFrame], dict], schema: str
) -> DataFrame:
    def apply(blocks_pdf: pd.DataFrame) -> pd.DataFrame:
        blocks_pdf = blocks_pdf.sort_values("first_line")
        return blocks_pdf[_BLOCK_KEYS].assign(**func(blocks_pdf))

    return summaries.groupBy("file_name").applyInPandas(
        apply, f"{_BLOCK_SCHEMA}, {schema}"
    )


def _summary(block: Any) -> dict:
    """Scan a block as one line: its first record (outside), and an open record's rest (inside)."""
    suffix_scans = _scan_record_suffixes(block.inside, ahead=OPEN)
    inside = suffix_scans[0] if (block.inside != EMPTY_SCAN).any() else EMPTY_SCAN
    return {
        "outside": [_first_record_scan(_scan_records(block.outside, suffix_scans[1:]))],
        "inside": [inside],
    }


def _look_ahead(summaries: pd.DataFrame) -> dict:
    ahead = _scan_record_suffixes(summaries["inside"].to_numpy(), _END_OF_FILE)[1:]
    return {
        "ahead": ahead,
        "header": _first_record_scan(
            _scan_records(summaries["outside"].to_numpy(), ahead)
        ),
    }


def _compute_block_transitions(block: Any) -> dict:
    """Return the exit state and the last record's start line for each possible entry state."""
    states, starts = _run_state_machine(block)
    return {"states": [states[-1].tolist()], "starts": [starts[-1].tolist()]}


def _propagate_states(outcomes: pd.DataFrame) -> dict:
    states, record_ids = [_OUTSIDE], [0]
    for block in outcomes.iloc[:-1].itertuples():
        record_ids.append(block.starts[states[-1]] or record_ids[-1])
        states.append(block.states[states[-1]])
    return {"state": states, "record_id": record_ids}


def _extract_multiline_rows(block: Any) -> dict:
    states, starts = (matrix[:, block.state] for matrix in _run_state_machine(block))
    line_numbers = block.first_line + np.arange(len(starts))
    is_continuation = starts != line_numbers
    columns = {
        "line": line_numbers,
        "record_id": np.maximum(starts, block.record_id),
        "is_skipped": is_continuation & (states[:-1] == _SKIPPING),
    }
    return {
        name: values[is_continuation | (states[1:] == _INSIDE)]
        for name, values in columns.items()
    }


def _run_state_machine(block: Any) -> tuple[np.ndarray, np.ndarray]:
    """Run the parser over a block and return two matrices, with one column per entry state.

    The first holds the state before each line and after the last. The second holds, for each line,
    the most recent line in the block that started a record, or 0 if there is none.
    """
    outside, inside = block.outside, block.inside
    suffix_scans = _scan_record_suffixes(inside, block.ahead)[1:]
    record_scans = _scan_records(outside, suffix_scans)
    header_scan = (
        _first_record_scan(record_scans) if block.header == EMPTY_SCAN else block.header
    )
    is_resync_point = (record_scans == header_scan) & ((record_scans & FLAWED) == 0)

    open_quote_state = np.where(suffix_scans & BADLY_CLOSED, _SKIPPING, _INSIDE)
    from_outside = np.where(outside & OPEN, open_quote_state, _OUTSIDE)
    after_closing = np.where(inside & OPEN, open_quote_state, _OUTSIDE)
    from_inside = np.where(inside == EMPTY_SCAN, _INSIDE, after_closing)
    from_skipping = np.where(is_resync_point, from_outside, _SKIPPING)
    transitions = np.stack([from_outside, from_inside, from_skipping], axis=1)

    # Compose transitions with a prefix scan: each pass doubles the number of lines a row covers.
    states = np.vstack([_STATES, transitions]).astype(np.int8)
    stride = 1
    while stride < len(states):
        states[stride:] = np.take_along_axis(states[stride:], states[:-stride], axis=1)
        stride *= 2
    is_start = (states[:-1] == _OUTSIDE) | (
        (states[:-1] == _SKIPPING) & is_resync_point[:, None]
    )
    line_numbers = block.first_line + np.arange(len(outside))
    return states, np.maximum.accumulate(is_start * line_numbers[:, None])


def _scan_record_suffixes(inside: np.ndarray, ahead: int) -> np.ndarray:
    """Scan the rest of the record, assuming an open quote before each line and after the last."""
    scans = np.append(inside.astype(np.int64), ahead)
    closing_indices = np.flatnonzero(scans != EMPTY_SCAN)
    closing_scans = scans[closing_indices]
    record_ends = np.flatnonzero(np.append((closing_scans[:-1] & OPEN) == 0, True))
    next_end = record_ends[np.searchsorted(record_ends, np.arange(len(closing_scans)))]

    def sum_to_record_end(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values)
        return prefix_sums[next_end] - prefix_sums + values

    flags = (
        np.minimum(sum_to_record_end(closing_scans & FLAWED), FLAWED)
        | closing_scans & BADLY_CLOSED
        | closing_scans[next_end] & OPEN
    )
    suffix_scans = sum_to_record_end(closing_scans // COMMA) * COMMA | flags
    return suffix_scans[np.searchsorted(closing_indices, np.arange(len(scans)))]


def _scan_records(outside: np.ndarray, suffix_scans: np.ndarray) -> np.ndarray:
    """Return the scan result of the full record that would start at each line."""
    flags = (outside | suffix_scans) & FLAWED | suffix_scans & OPEN
    separator_counts = outside // COMMA + suffix_scans // COMMA
    return np.where(outside & OPEN, separator_counts * COMMA | flags, outside)


def _first_record_scan(record_scans: np.ndarray) -> int:
    return record_scans[np.argmax(record_scans != EMPTY_SCAN)]
