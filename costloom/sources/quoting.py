"""Detect line breaks inside quoted CSV fields without fully parsing the text.

An opening quote only appears at the start of a field, and quotes inside it are escaped by doubling, so only odd-length
runs of quotes matter. After a comma or line break, such a run toggles the quote state. Anywhere else it resets the
state to unquoted, because it either closes a field or is literal text.

This module is pickled by value for the executors and must not import anything from the package.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'


def is_inside_quotes(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is quoted: row 0 assumes `data` starts a record, row 1 that it starts inside quotes."""
    quote_positions = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_positions, prepend=-2) > 1)
    odd_runs = quote_positions[
        run_starts[np.diff(run_starts, append=len(quote_positions)) % 2 == 1]
    ]
    is_toggle = np.append(
        False, (odd_runs == 0) | np.isin(data[odd_runs - 1], [_COMMA, _CR, _LF])
    )
    last_reset = np.maximum.accumulate(
        np.where(is_toggle, 0, np.arange(len(is_toggle)))
    )
    n_toggles = np.cumsum(is_toggle)
    parity = (n_toggles - n_toggles[last_reset]) % 2 == 1
    return np.stack([parity, parity ^ (last_reset == 0)])[
        :, np.searchsorted(odd_runs, positions)
    ]


def find_record_ends(text: bytes) -> np.ndarray:
    """Return the exclusive end offset of each complete record in `text`, which must start at a record boundary.

    A trailing CR does not end a record, since it may be the first byte of a CRLF.
    """
    data = np.frombuffer(text, np.uint8)
    is_line_break = data == _LF
    is_line_break[:-1] |= (data[:-1] == _CR) & (data[1:] != _LF)
    line_breaks = np.flatnonzero(is_line_break)
    return line_breaks[~is_inside_quotes(data, line_breaks)[0]] + 1


def add_line_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the `line_no` within the split and two candidate parse states (`readings`) to (file_no, split, line) rows.

    The first state assumes the split starts a record, and the second that it starts inside a quoted field. Each holds
    the number of records in the split that end `before` the line, and whether the line starts (`continues`) and
    ends (`stays_open`) inside quotes.
    """
    current_split = None
    for batch in batches:
        split_keys = np.stack([batch["file_no"], batch["split"]])
        for start, stop in pairwise(
            [
                *np.flatnonzero(np.diff(split_keys, prepend=-1).any(axis=0)),
                batch.num_rows,
            ]
        ):
            if current_split != (current_split := tuple(split_keys[:, start])):
                n_lines = 0
                n_records = np.zeros((2, 1), np.int64)
                in_quotes = np.array([False, True])
            chunk = batch[start:stop]
            text = pc.binary_join(
                pa.ListArray.from_arrays(
                    [0, len(chunk)], chunk["line"].cast(pa.binary())
                ),
                b"\n",
            )[0]
            line_ends = np.cumsum(pc.binary_length(chunk["line"]).to_numpy() + 1) - 1
            ends_in_quotes = is_inside_quotes(
                np.frombuffer(text.as_py(), np.uint8), line_ends
            )[in_quotes.astype(int)]
            starts_in_quotes = np.column_stack([in_quotes, ends_in_quotes[:, :-1]])
            record_counts = n_records + np.cumsum(~ends_in_quotes, 1)
            fields = {
                "before": record_counts - ~ends_in_quotes,
                "continues": starts_in_quotes,
                "stays_open": ends_in_quotes,
            }
            flat_states = pa.StructArray.from_arrays(
                [values.T.ravel() for values in fields.values()], list(fields)
            )
            parse_states = pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1) * 2, flat_states
            )
            yield chunk.append_column(
                "line_no", n_lines + np.arange(len(chunk))
            ).append_column("readings", parse_states)
            n_lines = n_lines + len(chunk)
            n_records = record_counts[:, -1:]
            in_quotes = ends_in_quotes[:, -1]
