"""Interleaved range asymmetric numeral coding of integer sequences in numpy.

Many lanes are coded side by side: symbol ``i`` belongs to lane ``i % lanes``, so
one numpy step codes one symbol of every lane. States live in ``[2**31, 2**63)``
and spill 32-bit words. At every checkpoint the lane states and the position in
the word stream are kept, so that decoding can begin there.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 1024
#: Steps of all lanes between two checkpoints.
CHECKPOINT_STEPS = 256

_U = np.uint64
_LOW = _U(1 << 31)
_MASK = _U((1 << SCALE_BITS) - 1)


@dataclass
class Table:
    """Frequencies of the symbols that occur, summing to ``2**SCALE_BITS``."""

    symbols: np.ndarray
    frequency: np.ndarray

    def __post_init__(self) -> None:
        self.first = np.concatenate([[0], np.cumsum(self.frequency)[:-1]]).astype(_U)
        self.frequency = self.frequency.astype(_U)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Table:
        """Scale symbol counts; every symbol that occurs keeps at least one slot."""
        symbols = np.flatnonzero(counts)
        if len(symbols) > 1 << SCALE_BITS:
            raise ValueError("more distinct symbols than slots")
        left = (1 << SCALE_BITS) - len(symbols)
        own = counts[symbols].astype(np.float64)
        scaled = np.floor(own / max(own.sum(), 1) * left).astype(np.int64) + 1
        if len(symbols):
            scaled[np.argmax(scaled)] += (1 << SCALE_BITS) - scaled.sum()
        return cls(symbols, scaled)

    def to_bytes(self) -> bytes:
        gaps = np.diff(self.symbols, prepend=0).astype("<u4")
        return zlib.compress(gaps.tobytes() + self.frequency.astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        gaps, frequency = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(gaps, dtype=np.int64), frequency.astype(np.int64))


def encode(ids: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """Code ``ids`` into ``(words, checkpoints)``."""
    rank = np.zeros(int(table.symbols[-1]) + 1 if len(table.symbols) else 1, np.int64)
    rank[table.symbols] = np.arange(len(table.symbols))
    state, words, marks, written = np.full(LANES, _LOW), [], [], 0
    for step in range((len(ids) + LANES - 1) // LANES - 1, -1, -1):
        own = rank[ids[step * LANES:(step + 1) * LANES]]
        frequency, x = table.frequency[own], state[:len(own)]
        full = x >= frequency << _U(63 - SCALE_BITS)
        spilled = x[full]
        words.append(spilled.astype("<u4"))
        written += len(spilled)
        x[full] = spilled >> _U(32)
        whole = x // frequency
        x += (whole << _U(SCALE_BITS)) - whole * frequency + table.first[own]
        if step % CHECKPOINT_STEPS == 0:
            marks.append(np.concatenate([[_U(written)], state]).astype("<u8"))
    return (b"".join(w.tobytes() for w in reversed(words)),
            b"".join(m.tobytes() for m in reversed(marks)))


def decode(words: bytes, checkpoints: bytes, table: Table, n: int, first: int = 0,
           last: int | None = None) -> np.ndarray:
    """Symbols ``first`` to ``last`` (exclusive) of ``n``, from the checkpoint before ``first``."""
    last = n if last is None else min(last, n)
    out = np.empty(max(last - first, 0), np.int64)
    if not len(out):
        return out
    owner = np.repeat(np.arange(len(table.symbols)), table.frequency.astype(np.int64))
    stream = np.frombuffer(words, "<u4")
    marks = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)
    begin = first // (LANES * CHECKPOINT_STEPS)
    at, state = len(stream) - int(marks[begin, 0]), marks[begin, 1:].astype(_U)
    for at_symbol in range(begin * CHECKPOINT_STEPS * LANES, last, LANES):
        x = state[:min(LANES, n - at_symbol)]
        slot = x & _MASK
        own = owner[slot]
        lo, hi = max(first, at_symbol), min(last, at_symbol + len(x))
        if lo < hi:
            out[lo - first:hi - first] = table.symbols[own[lo - at_symbol:hi - at_symbol]]
        x[:] = table.frequency[own] * (x >> _U(SCALE_BITS)) + slot - table.first[own]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << _U(32)) | stream[at:at + len(empty)]
        at += len(empty)
    return out
