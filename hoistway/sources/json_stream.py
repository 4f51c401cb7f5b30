"""Streaming parser for JSON of any size that keeps only the current value in memory."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import TextIO

_BLOCK_CHARS = 1 << 16

# A number, literal or escape within this many characters of the buffer's end may be truncated.
_LOOKAHEAD = 16

_SPACE = re.compile(r"[ \t\r\n]*")


class Number(str):
    """A JSON number kept as raw text to avoid losing precision before its type is chosen."""


class JsonStream:
    """Pull parser that iterates over arrays and objects, decoding values with Python's decoder."""

    def __init__(self, text: TextIO) -> None:
        self._text = text
        self._buffer = ""
        self._place = 0
        self._dropped = 0
        decoder = json.JSONDecoder(
            parse_int=Number, parse_float=Number, parse_constant=_reject_json_constant
        )
        self._decode = decoder.raw_decode

    @property
    def position(self) -> int:
        """The number of characters consumed."""
        return self._dropped + self._place

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at end of input."""
        while True:
            self._place = _SPACE.match(self._buffer, self._place).end()
            if self._place < len(self._buffer) or not self._read_more():
                return self._buffer[self._place : self._place + 1]

    def value(self) -> object:
        self.peek()
        while True:
            try:
                value, end = self._decode(self._buffer, self._place)
            except json.JSONDecodeError as error:
                maybe_truncated = error.msg.startswith(
                    "Unterminated"
                ) or self._is_near_end(error.pos)
                if not (maybe_truncated and self._read_more()):
                    error_position = self._dropped + error.pos
                    raise ValueError(
                        f"{error.msg}: character {error_position}"
                    ) from None
            else:
                if not (self._is_near_end(end) and self._read_more()):
                    self._place = end
                    return value

    def items(self, brackets: str = "[]") -> Iterator[None]:
        """Yield before each array element. The caller must consume the element."""
        opening, closing = brackets
        self._take(opening)
        if self.peek() == closing:
            self._take(closing)
            return
        yield
        while self._take("," + closing) == ",":
            yield

    def keys(self) -> Iterator[str]:
        """Yield each key of an object. The caller must consume its value."""
        for _ in self.items("{}"):
            if self.peek() != '"':
                raise ValueError(f"Expecting a quoted name: character {self.position}")
            key = self.value()
            self._take(":")
            yield key

    def _take(self, allowed: str) -> str:
        char = self.peek()
        if not char or char not in allowed:
            raise ValueError(f"Expecting one of {allowed!r}: character {self.position}")
        self._place += 1
        return char

    def _is_near_end(self, place: int) -> bool:
        return place + _LOOKAHEAD > len(self._buffer)

    def _read_more(self) -> bool:
        """Refill the buffer. Doubling the unread part keeps retries on a long value linear-time."""
        block = self._text.read(max(_BLOCK_CHARS, len(self._buffer) - self._place))
        if block:
            self._dropped += self._place
            self._buffer, self._place = self._buffer[self._place :] + block, 0
        return bool(block)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON value")
