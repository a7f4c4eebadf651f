"""Texts inside tasks: Arrow columns as flat byte arrays, in slices of bounded size."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about `limit` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 offsets of the texts; null reads as empty."""
    whole = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def byte_set(members: bytes) -> np.ndarray:
    """Lookup table of 256 flags."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags; no run crosses from one text into the next."""
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inner = offsets[(offsets > 0) & (offsets < len(mask))]
    before, after = np.empty_like(mask), np.empty_like(mask)
    before[0], before[1:], before[inner] = False, mask[:-1], False
    after[-1], after[:-1], after[inner - 1] = False, mask[1:], False
    return np.flatnonzero(mask & ~before), np.flatnonzero(mask & ~after) + 1


def owners(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the text that holds each byte position."""
    return np.searchsorted(offsets, positions, side="right") - 1


# Letters, digits and every byte of a character beyond ASCII.
WORD_BYTES = byte_set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number spread evenly over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def leading_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one number; `lengths` are cut to eight."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    numbers = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return numbers[starts] & FIRST_BYTES[np.minimum(lengths, 8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    lengths = ends - starts
    hashes = mixed(lengths.astype(np.uint64))
    left = np.arange(len(starts))
    done = 0
    while len(left := left[lengths[left] > done]):
        hashes[left] = mixed(hashes[left] * STEP + leading_bytes(data, starts[left] + done, lengths[left] - done))
        done += 8
    return hashes


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, and the start, end and text index of each word in them."""
    data, offsets = flat_bytes(texts)
    data = LOWER[data]
    starts, ends = runs(WORD_BYTES[data], offsets)
    return data, starts, ends, owners(starts, offsets)


def shingle_hashes(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every run of `width` words; a text of fewer words is one shingle."""
    out = hashes.copy()
    whole = np.ones(len(hashes), bool)
    for k in range(1, width):
        same = np.zeros(len(hashes), bool)
        same[:-k] = owner[k:] == owner[:-k]
        follow = np.zeros(len(hashes), np.uint64)
        follow[:-k][same[:-k]] = hashes[k:][same[:-k]]
        out = mixed(out * STEP + follow)
        whole = same
    first = np.ones(len(hashes), bool)
    first[1:] = owner[1:] != owner[:-1]
    keep = whole | first
    return out[keep], owner[keep]
