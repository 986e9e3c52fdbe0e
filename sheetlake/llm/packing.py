"""Patched frame-of-reference packing of unsigned 32-bit integers.

Numbers are cut into blocks of 128. A block stores its minimum, then what each
number exceeds it by in a width that fits 90 % of them (never fewer bits than
that share needs). Numbers that need more keep their low bits in place and put
the rest into the block's exception list.

Layout of a block, little-endian: minimum (4 bytes), width in bits (1), number
of exceptions (1), the packed low bits (16 x width bytes), exception places
(1 byte each), exception high bits (4 bytes each).
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
HEAD = 6


def pack(numbers: np.ndarray, share: float = 0.9) -> tuple[np.ndarray, np.ndarray]:
    """The packed bytes of ``numbers`` and where each block starts in them."""
    n = len(numbers)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    blocks = np.full(-(-n // BLOCK) * BLOCK, numbers[-1], np.uint32)
    blocks[:n] = numbers
    blocks = blocks.reshape(-1, BLOCK)
    least = blocks.min(1)
    over = blocks - least[:, None]
    at_share = np.partition(over, int(share * (BLOCK - 1)), axis=1)[:, int(share * (BLOCK - 1))]
    widths = np.ceil(np.log2(at_share.astype(np.float64) + 1)).astype(np.int64)
    high = over.astype(np.uint64) >> widths.astype(np.uint64)[:, None]
    patched = high > 0
    patches = patched.sum(1)
    sizes = HEAD + 16 * widths + 5 * patches
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(sizes.sum(), np.uint8)
    out[starts[:, None] + np.arange(4)] = least.astype("<u4")[:, None].view(np.uint8)
    out[starts + 4] = widths
    out[starts + 5] = patches
    for width in np.unique(widths[widths > 0]):
        of = np.flatnonzero(widths == width)
        low, bits = over[of], np.empty((len(of), BLOCK, width), np.uint8)
        for k in range(width):
            bits[:, :, k] = (low >> np.uint32(k)) & np.uint32(1)
        packed = np.packbits(bits.reshape(len(of), -1), axis=1, bitorder="little")
        out[(starts[of] + HEAD)[:, None] + np.arange(16 * width)] = packed
    block, place = np.nonzero(patched)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(patches) - patches, patches)
    lists = (starts + HEAD + 16 * widths)[block]
    out[lists + nth] = place
    out[(lists + patches[block] + 4 * nth)[:, None] + np.arange(4)] = (
        high[block, place].astype("<u4")[:, None].view(np.uint8)
    )
    return out, starts


def unpack(data: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` numbers of the blocks of ``data`` that begin at ``starts``."""
    if n == 0:
        return np.zeros(0, np.uint32)
    least = np.ascontiguousarray(data[starts[:, None] + np.arange(4)]).view("<u4")[:, 0]
    widths, patches = data[starts + 4].astype(np.int64), data[starts + 5].astype(np.int64)
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        of = np.flatnonzero(widths == width)
        packed = data[(starts[of] + HEAD)[:, None] + np.arange(16 * width)]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(of), BLOCK, width)
        total = np.zeros((len(of), BLOCK), np.uint32)
        for k in range(width):
            total |= bits[:, :, k].astype(np.uint32) << np.uint32(k)
        out[of] = total
    block = np.repeat(np.arange(len(starts)), patches)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(patches) - patches, patches)
    lists = (starts + HEAD + 16 * widths)[block]
    high = np.ascontiguousarray(data[(lists + patches[block] + 4 * nth)[:, None] + np.arange(4)]).view("<u4")
    out[block, data[lists + nth]] |= (high.reshape(-1).astype(np.uint64) << widths[block].astype(np.uint64)).astype(np.uint32)
    return (out + least[:, None]).reshape(-1)[:n]
