"""Words of many texts at once, as numpy arrays over an Arrow column's own bytes.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. All functions handle a whole batch of texts with array
operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SECOND_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Texts(NamedTuple):
    """The bytes of several texts in a row, with eight spare bytes at the end, and where each text begins."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Where each word lies in the bytes, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def cut_batch(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that the rows of each piece have about four megabytes by their ``sizes``; a larger row comes alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        limit = (ends[at - 1] if at else 0) + SLICE_BYTES
        to = max(at + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts of each piece have about four megabytes; a longer text comes alone."""
    for batch in batches:
        yield from cut_batch(batch, pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))


def read_texts(column: pa.Array, lower: bool = False) -> Texts:
    """The column's bytes, a null as an empty text, with A-Z in lower case if asked for."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        found = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        data[:size] = LOWER[found] if lower else found
    return Texts(data, offsets - offsets[0])


def find_runs(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of marked bytes; a run never crosses from one text into the next."""
    size = int(offsets[-1])
    inside = inside[:size]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = inside[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    stops[last] = inside[last]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def split_words(texts: Texts) -> Words:
    return find_runs(~IS_SPACE[texts.data], texts.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit reaches every output bit; one to one."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes have equal hashes wherever they lie."""
    lengths = ends - starts
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix(lengths.astype(np.uint64) ^ (eights[starts] & LOW_BYTES[np.minimum(lengths, 8)]) * MULTIPLIER)
    more = np.flatnonzero((lengths > 8) & (lengths <= 64))
    done = 8
    while len(more):
        left = np.minimum(lengths[more] - done, 8)
        hashes[more] = mix(hashes[more] ^ (eights[starts[more] + done] & LOW_BYTES[left]))
        done += 8
        more = more[lengths[more] > done]
    for i in np.flatnonzero(lengths > 64):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return hashes


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbours, by its first position; windows may cross texts."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, size):
        total = total * MULTIPLIER + hashes[k : k + count]
    return mix(total)


def distinct_words(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The index of one occurrence of each different word, and for every word which of these it equals."""
    _, first, which = np.unique(hash_spans(texts.data, words.starts, words.ends), return_index=True, return_inverse=True)
    return first, which


def gather_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans' bytes in a row, each after a copy of ``before``; and the offsets of these pieces."""
    lengths = ends - starts + len(before)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    found = data[np.maximum(place - len(before) + np.repeat(starts, lengths), 0)]
    for k, value in enumerate(before):
        found[offsets[:-1] + k] = value
    return found, offsets
