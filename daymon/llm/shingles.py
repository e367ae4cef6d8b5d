"""Sets of hashed word shingles, computed for a whole text at once with NumPy."""

from __future__ import annotations

import numpy as np

#: Odd multiplier of the polynomial over a word's bytes, and its inverse modulo 2**64.
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 1 << 64)
#: One random number for each byte value; capital letters have those of small ones.
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTES[65:91] = BYTES[97:123]
#: White space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Bytes whose words are hashed at once, which bounds memory for very long texts.
BLOCK = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    return np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


FORWARD, BACKWARD = _powers(STEP, BLOCK), _powers(STEP_BACK, BLOCK)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value with all its bits stirred, one to one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _block_words(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in at most BLOCK bytes."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE.take(data), [True]])))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(BYTES.take(data) * FORWARD[: data.size], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * BACKWARD[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word of a text in turn, with A-Z read as a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    found, at = [], 0
    while at < data.size:
        end = min(at + BLOCK, data.size)
        if end < data.size:
            # Cut after the last white space of the block, so that no word is split.
            spaces = np.flatnonzero(SPACE[data[at:end]])
            if spaces.size:
                end = at + int(spaces[-1]) + 1
            else:
                rest = np.flatnonzero(SPACE[data[end:]])
                end = end + int(rest[0]) if rest.size else data.size
        found.append(_block_words(data[at:end]) if end - at <= BLOCK else _long_word(data[at:end]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _long_word(data: np.ndarray) -> np.ndarray:
    """Hash of a single word of more than BLOCK bytes."""
    value = 0
    for at in range(0, data.size, BLOCK):
        part = data[at : at + BLOCK]
        value = (value * int(FORWARD[-1]) + int((BYTES[part] * FORWARD[: part.size]).sum(dtype=np.uint64))) % (1 << 64)
    return mixed(np.array([value + data.size], np.uint64))


def shingle_set(text: str | None, words: int = 4) -> np.ndarray:
    """Sorted hashes of a text's different word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes = word_hashes(text)
    if not hashes.size:
        return hashes
    size = min(words, hashes.size)
    total = np.full(hashes.size - size + 1, size, np.uint64)
    for i in range(size):
        total *= np.uint64(STEP)
        total += hashes[i : i + total.size]
    found = np.sort(mixed(total))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]
