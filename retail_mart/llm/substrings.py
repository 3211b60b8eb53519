"""Hashes of all fixed-length byte strings of a buffer, and the anchors that equal strings share."""

from __future__ import annotations

import numpy as np

BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``data[i:i + length]`` for every i, by doubling the length; one number shorter than zero gives none."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    power, width, done = BYTE_CODES[data], 1, 0
    total = None
    while True:
        if length & width:
            part = power[done:done + n]
            total = part.copy() if total is None else total * np.uint64(pow(BASE, width, 1 << 64)) + part
            done += width
        if width * 2 > length:
            break
        power = power[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + power[width:]
        width *= 2
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``values[i:i + width]`` for every i, by doubling the width."""
    n, least, have = len(values) - width + 1, values, 1
    while have * 2 <= width:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    return np.minimum(least[:n], least[width - have:width - have + n])


def anchors(data: np.ndarray, gram: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes the place of its least gram hash, rightmost of equal ones; and all gram hashes.

    The choice depends on the string's own bytes only, so equal strings choose the same gram at the same offset.
    """
    grams = window_hashes(data, gram)
    places = np.uint64(MASK >> 33) - np.arange(len(grams), dtype=np.uint64)
    least = least_of_each((grams & np.uint64(MASK ^ (MASK >> 33))) | places, length - gram + 1)
    return (np.uint64(MASK >> 33) - (least & np.uint64(MASK >> 33))).astype(np.int64), grams
