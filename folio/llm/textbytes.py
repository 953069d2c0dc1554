"""Whole columns of text as byte arrays: words and hashes without a Python loop per word.

Spark hands tasks Arrow batches whose text column is one buffer of UTF-8 bytes. The
separators of words are ASCII, so words can be found in the bytes themselves. Batches are
walked in blocks of about a megabyte, which bounds the memory of a task; only a single text
larger than that makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: An odd base, so that its powers can be inverted modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_random = np.random.default_rng(20240229)
#: A random value for every byte; the second table gives A-Z the values of a-z.
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < count:
        size = max(count, BLOCK_BYTES + 4096)
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:count], _powers["down"][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]`` for every pair, from one running sum."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as ``(first, last, data, starts)``; text i is ``data[starts[i]:starts[i + 1]]``.

    A null text is an empty one.
    """
    if not len(texts):
        return
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


#: Bytes of words: all but the space and 9 to 13.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of letters and digits, with everything beyond ASCII taken for a letter.
LETTER_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def find_words(data: np.ndarray, starts: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``word_bytes``, and each text's first word (one more at the end).

    No word reaches into the next text.
    """
    solid = word_bytes[data]
    begin, finish = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    finish[:-1] &= ~solid[1:]
    filled = starts[:-1] < starts[1:]
    heads, tails = starts[:-1][filled], starts[1:][filled] - 1
    begin[heads] = solid[heads]
    finish[tails] = solid[tails]
    word_starts = np.flatnonzero(begin)
    return word_starts, np.flatnonzero(finish) + 1, np.searchsorted(word_starts, starts)


def window_starts(first_word: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every word that starts a window of ``length`` words within its text, and each text's first window."""
    counts = np.maximum(np.diff(first_word) - length + 1, 0)
    first_window = np.concatenate([[0], np.cumsum(counts)])
    shift = np.repeat(first_word[:-1] - first_window[:-1], counts)
    return np.arange(first_window[-1]) + shift, first_window


def code_points(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a block as numbers, and where each text starts among them."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points, before[starts]


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the values of each text, in double precision; ``values`` can have columns."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def map_batches(work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]):
    """Turn a function of one Arrow batch into one that ``mapInArrow`` takes; empty batches are skipped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from work(batch)
    return run
