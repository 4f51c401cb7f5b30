"""Parse a single delivered file inside a task using Python's standard CSV and JSON parsers.

Spark's readers apply one header to a whole directory and cannot report a status per file. Here
each file is parsed with its own header, and a malformed file yields a rejection reason instead of
raising.
"""

from __future__ import annotations

import csv
import io
import json
import math
import re
import sys
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import zip_longest
from typing import BinaryIO, TextIO

from hoistway.functions.names import normalize_name
from hoistway.sources.json_stream import JsonStream

FORMATS = ("csv", "json")

# Output schema of `parse_document`. `is_string` distinguishes JSON strings from other JSON values.
# Column-oriented JSON that spans multiple chunks uses `loose_cells`, which Spark groups by label.
DOCUMENT_SCHEMA = (
    "status string, reason string, layout string, first_record bigint, n_records bigint, "
    "columns array<struct<"
    "name: string, raw_name: string, cells: array<string>, is_string: array<boolean>>>, "
    "loose_cells array<struct<"
    "label: string, header: string, position: bigint, cell: string, is_string: boolean>>"
)

_SURROGATE = re.compile(r"[\ud800-\udfff]")
_INVALID_LAYOUT_MESSAGE = (
    "the JSON is neither an array of records nor an object of columns"
)


def parse_document(
    file_name: str,
    open_file: Callable[[], BinaryIO],
    file_format: str | None = None,
    accept: Sequence[str] = FORMATS,
    piece_chars: float = math.inf,
) -> Iterator[dict]:
    """Parse a file, yielding its status and, if readable, its columns sorted by normalised name.

    The status is the first of 'bad_suffix', 'unreadable', 'header_clash' and 'ok' that applies.
    If `file_format` is not given, the file extension (case-sensitive) must be in `accept`.

    Valid files of any size are yielded in chunks of about `piece_chars` characters. Multi-chunk
    files are read twice, because the whole file must be validated before any record is emitted.
    """
    if file_format is None:
        _, dot, file_format = file_name.rpartition(".")
        if not dot or file_format not in accept:
            yield {
                "status": "bad_suffix",
                "reason": f"the suffix is not {' or '.join(accept)}",
            }
            return

    json_headers = {}

    def read_chunks() -> Iterator[dict]:
        with io.TextIOWrapper(open_file(), encoding="utf-8-sig", newline="") as text:
            if file_format == "csv":
                yield from map(_validate_headers, _read_csv(text, piece_chars))
            else:
                yield from map(
                    _validate_headers, _read_json(text, piece_chars, json_headers)
                )

    try:
        ((last_index, last_chunk),) = deque(enumerate(read_chunks()), maxlen=1)
    except (ValueError, RecursionError, csv.Error) as error:
        yield {"status": "unreadable", "reason": str(error)}
        return
    yield from (
        read_chunks() if last_index and last_chunk["status"] == "ok" else [last_chunk]
    )


def _validate_headers(piece: dict) -> dict:
    columns = [
        {**entry, "name": normalize_name(entry["raw_name"])}
        for entry in piece["columns"]
    ]
    columns.sort(key=lambda entry: entry["name"])
    for first, second in zip(columns, columns[1:]):
        if first["name"] == second["name"]:
            reason = (
                f"{first['raw_name']!r} and {second['raw_name']!r} name the same column"
            )
            return {"status": "header_clash", "reason": reason, "columns": columns}
    return {**piece, "status": "ok", "columns": columns}


def _read_csv(text: TextIO, piece_chars: float) -> Iterator[dict]:
    rows = _csv_rows(text)
    header = next(rows)
    records = []
    n_chars = 0
    first_record = 0
    for row in rows:
        if len(row) > len(header):
            raise ValueError("a record is longer than the header")
        if n_chars >= piece_chars:
            yield _build_csv_chunk(header, records, first_record)
            records, n_chars, first_record = [], 0, first_record + len(records)
        records.append(row)
        n_chars += len(header) + sum(map(len, row))
    yield _build_csv_chunk(header, records, first_record)


def _csv_rows(text: TextIO) -> Iterator[list[str]]:
    """Yield non-empty CSV rows. Raise at end of input for an unclosed quote or a blank file."""
    csv.field_size_limit(sys.maxsize)
    is_blank = True

    def iter_lines() -> Iterator[str]:
        nonlocal is_blank
        for line in text:
            is_blank = is_blank and line.isspace()
            yield line
        # Sentinel line: parses as an empty row unless a quoted field is still open.
        yield "\n"

    for row in csv.reader(iter_lines()):
        if row:
            yield row
    if row:
        raise ValueError("a quote is never closed")
    if is_blank:
        raise ValueError("the file is blank")


def _build_csv_chunk(
    header: list[str], records: list[list[str]], first_record: int
) -> dict:
    by_column = zip_longest(header, *records)
    return {
        "layout": "csv",
        "first_record": first_record,
        "n_records": len(records),
        "columns": [{"raw_name": cells[0], "cells": cells[1:]} for cells in by_column],
    }


def _read_json(
    text: TextIO, piece_chars: float, headers: dict[str, int]
) -> Iterator[dict]:
    """Yield chunks with the columns in `headers`, which is fully populated after the first pass."""
    stream = JsonStream(text)
    readers = {"[": _read_records, "{": _read_columns}
    if stream.peek() not in readers:
        raise ValueError(
            _INVALID_LAYOUT_MESSAGE if stream.peek() else "the file is blank"
        )
    yield from readers[stream.peek()](stream, piece_chars, headers)
    if stream.peek():
        raise ValueError(f"Extra data: character {stream.position}")


def _read_records(
    stream: JsonStream, piece_chars: float, headers: dict
) -> Iterator[dict]:
    records, first_record, chunk_start = [], 0, 0
    for _ in stream.items():
        if records and stream.position - chunk_start >= piece_chars:
            yield _build_json_chunk("records", headers, records, first_record)
            records, first_record, chunk_start = (
                [],
                first_record + len(records),
                stream.position,
            )
        if stream.peek() != "{":
            raise ValueError(_INVALID_LAYOUT_MESSAGE)
        records.append(stream.value())
        headers.update(dict.fromkeys(records[-1], 0))
    yield _build_json_chunk("records", headers, records, first_record)


def _read_columns(
    stream: JsonStream, piece_chars: float, headers: dict
) -> Iterator[dict]:
    """Parse column-oriented JSON. The last duplicate key is kept; `headers` stores its index."""
    cells, chunk_start = [], 0

    def get_active_cells() -> list[tuple]:
        return [
            cell for column_index, *cell in cells if headers[cell[1]] == column_index
        ]

    def build_loose_cells_chunk() -> dict:
        loose_cells = [
            (
                ascii(label),
                _replace_lone_surrogates(name),
                position,
                _cell_text(value),
                type(value) is str,
            )
            for label, name, position, value in get_active_cells()
        ]
        return {
            **_build_json_chunk("columns", headers, [], 0),
            "loose_cells": loose_cells,
        }

    for column_index, name in enumerate(stream.keys()):
        headers[name] = max(column_index, headers.get(name, 0))
        if stream.peek() != "{":
            raise ValueError(_INVALID_LAYOUT_MESSAGE)
        for label in stream.keys():
            if stream.position - chunk_start >= piece_chars:
                yield build_loose_cells_chunk()
                cells, chunk_start = [], stream.position
            if stream.peek() in ("[", "{"):
                raise ValueError("a record holds a nested value")
            cells.append((column_index, label, name, stream.position, stream.value()))
    if chunk_start:
        yield build_loose_cells_chunk()
        return
    records = defaultdict(dict)
    for label, name, _, value in get_active_cells():
        records[label][name] = value
    yield _build_json_chunk("columns", headers, list(records.values()), 0)


def _build_json_chunk(
    layout: str, headers: Iterable[str], records: list[dict], offset: int
) -> dict:
    columns = [
        {
            "raw_name": _replace_lone_surrogates(name),
            "cells": [_cell_text(record.get(name)) for record in records],
            "is_string": [type(record.get(name)) is str for record in records],
        }
        for name in headers
    ]
    return {
        "layout": layout,
        "first_record": offset,
        "n_records": len(records),
        "columns": columns,
    }


def _cell_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value and _replace_lone_surrogates(value)
    if isinstance(value, bool):
        return json.dumps(value)
    raise ValueError("a record holds a nested value")


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD. JSON can escape them, but UTF-8 cannot encode them."""
    return text if text.isascii() else _SURROGATE.sub("\ufffd", text)
