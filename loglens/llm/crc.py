"""CRC-32 of many byte spans at once, and of their concatenations.

A CRC is linear, so that of two joined strings follows from the two CRCs and
the length of the second one. Runs of words therefore need no second look at
their bytes. Values equal those of ``zlib.crc32``.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Spans up to this length are worked off together, byte by byte.
SHORT = 64
#: Lengths below this one have a table of their own for joining.
DIRECT = 32

#: Effect of one byte on the register, as in ``zlib``.
STEP = np.array([zlib.crc32(bytes([v])) for v in range(256)], np.uint32) ^ np.uint32(zlib.crc32(b"\0"))


def _zero_byte(crc: np.ndarray) -> np.ndarray:
    return STEP[crc & np.uint32(0xFF)] ^ (crc >> np.uint32(8))


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map, given by its values for each of the four bytes."""
    moved = table[0, crc & np.uint32(0xFF)]
    for k in range(1, 4):
        moved = moved ^ table[k, (crc >> np.uint32(8 * k)) & np.uint32(0xFF)]
    return moved


def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Maps for ``DIRECT`` lengths of zero bytes, and for powers of two from there."""
    same = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None])
    direct = [same]
    for _ in range(DIRECT):
        direct.append(_zero_byte(direct[-1]))
    doubled = [direct.pop()]
    while len(doubled) < 32:
        doubled.append(_apply(doubled[-1], doubled[-1]))
    return np.stack(direct), doubled


BY_LENGTH, DOUBLED = _tables()


def crc_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``zlib.crc32`` of every ``data[start:end]``."""
    lengths = ends - starts
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero(lengths <= SHORT)
    for k in range(SHORT):
        left = left[lengths[left] > k]
        if not len(left):
            break
        crc[left] = STEP[(crc[left] ^ data[starts[left] + k]) & np.uint32(0xFF)] ^ (crc[left] >> np.uint32(8))
    crc = ~crc
    for i in np.flatnonzero(lengths > SHORT).tolist():
        crc[i] = zlib.crc32(data[starts[i]:ends[i]])
    return crc


def crc_of_joined(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC of two strings joined, from their CRCs and the length of the second."""
    low = second_length % DIRECT
    moved = BY_LENGTH[low, 0, first & np.uint32(0xFF)]
    for k in range(1, 4):
        moved ^= BY_LENGTH[low, k, (first >> np.uint32(8 * k)) & np.uint32(0xFF)]
    high = second_length // DIRECT
    for k in range(int(high.max(initial=0)).bit_length()):
        has = np.flatnonzero((high >> k) & 1)
        moved[has] = _apply(DOUBLED[k], moved[has])
    return moved ^ second
