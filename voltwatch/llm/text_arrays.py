"""Words of many texts at once, as numpy arrays over Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. These are single bytes in UTF-8, so words are cut
without decoding the text and without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C55  # odd, so it has an inverse modulo 2**64

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# One random 64-bit value per byte; the seed fixes the hashes for good.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
BYTE_VALUES_FOLDED = BYTE_VALUES.copy()
BYTE_VALUES_FOLDED[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``most`` bytes of text; a longer text is a piece of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the offset of each text in it (one more at the end)."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of equal bytes in ``kinds``, zeros left out; a run ends with its text."""
    before = np.zeros_like(kinds)
    before[1:] = kinds[:-1]
    before[offsets[:-1][offsets[:-1] < len(kinds)]] = 0
    after = np.zeros_like(kinds)
    after[:-1] = kinds[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = 0
    return np.flatnonzero((kinds != 0) & (kinds != before)), np.flatnonzero((kinds != 0) & (kinds != after)) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (one more at the end)."""
    starts, ends = runs(~IS_SPACE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BLOCK_BYTES, _BASE), _powers(_BLOCK_BYTES, pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of every span, equal for equal bytes.

    Spans are polynomials in the byte values, read off running sums. The sums run
    over blocks of whole spans, so memory does not grow with the text.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _BLOCK_BYTES, "right")))
        size = int(ends[j - 1] - first)
        up, down = (_UP, _DOWN) if size <= _BLOCK_BYTES else (_powers(size, _BASE), _powers(size, pow(_BASE, -1, 2**64)))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[first : first + size]] * up[:size], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text, its distinct runs of ``size`` words as sorted hashes, A-Z folded to a-z.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    starts, ends, first = words(data, offsets)
    word = hashes(data, starts, ends, BYTE_VALUES_FOLDED)
    weights = [np.uint64(pow(_BASE, 3 + 2 * k, 2**64)) for k in range(size)]
    full = max(0, len(word) - size + 1)
    windows = np.zeros(full, np.uint64)
    for k, weight in enumerate(weights):
        windows += word[k : k + full] * weight
    windows = mix(windows)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(windows[a : b - size + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif b > a:
            total = np.array([b - a], np.uint64)
            for k in range(b - a):
                total += word[a + k] * weights[k]
            out.append(mix(total))
        else:
            out.append(np.empty(0, np.uint64))
    return out
