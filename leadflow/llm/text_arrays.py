"""Texts of an Arrow batch as byte arrays, and their words as hashes, without a loop per text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text that are worked on at once; a longer text is worked on alone.
SLICE_BYTES = 2 << 20
#: Longer words are hashed one by one.
LONG_WORD = 64
WHITE_SPACE = b" \t\n\x0b\x0c\r"
MIX = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(0xD6E8FEB86659FD93)
LOWER = np.arange(256, dtype="u1")
LOWER[65:91] += 32


@dataclass
class TextSlice:
    """Neighbouring texts: row ``first + i`` holds ``data[offsets[i] : offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The UTF-8 bytes of all texts in slices of whole texts; null is the empty text."""
    if not len(column):
        return
    column = column.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, "i8")[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, "u1") if data_buffer else np.zeros(0, "u1")
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each position the following eight bytes as one number, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, "u1")])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * FOLD
    return values ^ (values >> np.uint64(29))


def find_words(part: TextSlice, separators: bytes = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are not separators, with a 64-bit hash of each."""
    data, offsets = part.data, part.offsets
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    bounds = offsets[:-1][np.diff(offsets) > 0]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[bounds] = inside[bounds]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[bounds[1:] - 1] = inside[bounds[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(starts, ends, rows, hash_spans(data, starts, ends))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span."""
    lengths = ends - starts
    loads = eight_bytes(data)
    hashes = lengths.astype("u8") * MIX
    todo = np.arange(len(starts))
    for at in range(0, LONG_WORD, 8):
        todo = todo[lengths[todo] > at]
        if not len(todo):
            break
        missing = np.clip(8 - (lengths[todo] - at), 0, 7).astype("u8") * np.uint64(8)
        block = loads[starts[todo] + at] << missing
        hashes[todo] = mixed(hashes[todo] * MIX + block)
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return hashes
