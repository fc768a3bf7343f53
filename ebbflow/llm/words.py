"""Hashes of all words of a batch of texts, computed on the raw UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; a longer text is handled alone, whole.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_ALNUM = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def word_hashes(texts: pa.Array, punctuation: bool = True, pieces: tuple[int, ...] = ()
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first text, hashes, offsets)`` for runs of texts, in order.

    ``hashes`` holds one 64-bit hash per word; text ``first + k`` owns
    ``hashes[offsets[k]:offsets[k + 1]]``. Words are separated by ASCII white
    space and compared with A-Z in lower case. With ``punctuation`` off, ASCII
    punctuation and the general punctuation block separate words too. A null
    text has no words. Every text is read whole.

    With ``pieces``, ``hashes`` has a row for the words and one for each piece: the
    first ``n`` bytes of every word, or the last ``-n`` for a negative ``n``.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    ends = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        yield first, *_hashes(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first],
                              punctuation, pieces)
        first = last


def _word_bounds(data: np.ndarray, bounds: np.ndarray, punctuation: bool
                 ) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word runs across the texts' ``bounds``."""
    inside = np.zeros(len(data) + 2, bool)
    if punctuation:
        inside[1:-1] = ~_SPACES[data]
    else:
        inside[1:-1] = _ALNUM[data]
        dash = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        for k in range(3):
            inside[dash + 1 + k] = False
    change = inside[1:] != inside[:-1]
    starts_mark, ends_mark = change & inside[1:], change & inside[:-1]
    cut = bounds[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]  # words that touch across two texts
    starts_mark[cut] = ends_mark[cut] = True
    return np.flatnonzero(starts_mark), np.flatnonzero(ends_mark)


def first_characters(texts: pa.Array) -> np.ndarray:
    """The code point that each word of ``texts`` begins with (punctuation separates words)."""
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    starts, _ = _word_bounds(data, ends - ends[0], punctuation=False)
    lead = data[starts].astype(np.int64)
    after = lambda k: data[np.minimum(starts + k, len(data) - 1)].astype(np.int64) & 0x3F
    return np.where(lead < 0x80, lead, np.where(
        lead < 0xE0, (lead & 0x1F) << 6 | after(1), np.where(
            lead < 0xF0, (lead & 0x0F) << 12 | after(1) << 6 | after(2),
            (lead & 0x07) << 18 | after(1) << 12 | after(2) << 6 | after(3))))


def _hashes(data: np.ndarray, bounds: np.ndarray, punctuation: bool, pieces: tuple[int, ...]
            ) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = _word_bounds(data, bounds, punctuation)
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    if pieces:
        rows = [hashes]
        for n in pieces:
            low = starts if n > 0 else np.maximum(starts, ends + n)
            high = np.minimum(ends, starts + n) if n > 0 else ends
            rows.append(mix((sums[high] - sums[low]) * inverse[low] + np.uint64(n % 2**64)))
        hashes = np.stack(rows)
    return hashes, np.searchsorted(starts, bounds)
