"""Vectorised views of text columns: bytes, words and shingle hashes as NumPy arrays.

Arrow batches are cut into blocks of a few megabytes of text, so a task's memory does
not depend on how many long texts fall into one batch. A single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

#: The white space that separates words: blank, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

U64 = np.uint64
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, (2, 256), dtype=np.uint64) | U64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` holds about ``limit`` bytes; one long text stays whole."""
    for batch in batches:
        ends = offsets(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more entry than texts). Null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1] if at else np.zeros(1, np.int64)
    first, last = (int(at[0]), int(at[-1])) if len(at) else (0, 0)
    raw = np.frombuffer(data, np.uint8)[first:last] if data and last > first else np.zeros(0, np.uint8)
    return raw, at - first


def words(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word."""
    if not len(raw):
        return (np.zeros(0, np.int64),) * 3
    inside = ~SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    start = np.flatnonzero(inside & (edge[:-1] | ~before))
    end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return start, end, np.searchsorted(at, start, "right") - 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            line = np.full(n, base, np.uint64)
            line[0] = 1
            _POWERS[name] = np.multiply.accumulate(line)
    return _POWERS["up"], _POWERS["down"]


def prefix_sums(raw: np.ndarray, seed: int = 0) -> np.ndarray:
    """Sums over the bytes so far, from which :func:`run_hashes` takes the hash of any run; A-Z count as a-z."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[seed][LOWER[raw]] * _powers(max(len(raw), BLOCK_BYTES))[0][:len(raw)], out=total[1:])
    return total


def run_hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, the same wherever the run stands."""
    return mix((total[end] - total[start]) * _powers(len(total))[1][start])


def shingle_hashes(raw: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words gives one hash, of all its words; one without words gives none.
    """
    start, end, text = words(raw, at)
    hashed = run_hashes(prefix_sums(raw), start, end)
    counts = np.bincount(text, minlength=len(at) - 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    padded = np.concatenate([hashed, np.zeros(size, np.uint64)])
    keys = np.zeros(len(hashed), np.uint64)
    for i in range(size):
        weight = U64((0xD6E8FEB86659FD93 * (2 * i + 1)) % 2**64)
        present = np.arange(len(hashed)) + i < first[text + 1]
        keys += np.where(present, padded[i:i + len(hashed)], U64(i)) * weight
    keys = mix(keys)
    out = []
    for a, n in zip(first[:-1].tolist(), counts.tolist()):
        run = np.sort(keys[a:a + (max(1, n - size + 1) if n else 0)])
        out.append(run[np.concatenate([[True], run[1:] != run[:-1]])] if len(run) > 1 else run)
    return out
