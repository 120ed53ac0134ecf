"""Patched frame-of-reference packing of token ids.

Ids are taken in blocks. A block stores its smallest id once and every other id as the
difference to it, in as few bits as hold most of the differences. The few larger ones, its
exceptions, follow with their places. An index keeps where each block starts, so any run
of ids can be read without the blocks before it.
"""

from __future__ import annotations

import numpy as np

#: Ids in a block, and the percentage of their differences that the chosen width must hold.
BLOCK = 4096
FIT_PERCENT = 98
#: Blocks packed or unpacked in one step.
STEP = 64

INDEX = np.dtype([("start", "<u8"), ("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed blocks of some ids, and their index."""
    count = -(-len(ids) // BLOCK)
    index = np.zeros(count, INDEX)
    if not count:
        return b"", index
    values = np.pad(ids.astype("<u4"), (0, count * BLOCK - len(ids)), "edge").reshape(count, BLOCK)
    index["least"] = values.min(axis=1)
    values -= index["least"][:, None]
    fitting = -(-BLOCK * FIT_PERCENT // 100) - 1
    # The exponent of a whole number is its length in bits.
    index["width"] = np.frexp(np.partition(values, fitting, axis=1)[:, fitting].astype(float))[1]

    payloads: list[bytes] = [b""] * count
    for width in np.unique(index["width"]).tolist():
        same = np.flatnonzero(index["width"] == width)
        for some in np.split(same, range(STEP, len(same), STEP)):
            bits = np.unpackbits(values[some].view(np.uint8), bitorder="little")
            rows = np.packbits(bits.reshape(len(some), -1, 32)[:, :, :width].reshape(len(some), -1),
                               axis=1, bitorder="little")
            large = values[some].astype(np.uint64) >> np.uint64(width) > 0
            for at, row, misfits in zip(some.tolist(), rows, large):
                places = np.flatnonzero(misfits)
                index["exceptions"][at] = len(places)
                payloads[at] = (row.tobytes() + places.astype("<u2").tobytes()
                                + values[at][places].tobytes())
    index["start"] = np.cumsum([0] + [len(p) for p in payloads[:-1]])
    return b"".join(payloads), index


def unpack(packed: memoryview | bytes, index: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` ids behind an index; ``packed`` begins with the first of its blocks."""
    data = np.frombuffer(packed, np.uint8)
    starts = (index["start"] - index["start"][:1]).astype(np.int64)
    values = np.zeros((len(index), BLOCK), "<u4")
    for width in np.unique(index["width"]).tolist():
        same = np.flatnonzero(index["width"] == width)
        size = BLOCK * width // 8
        for some in np.split(same, range(STEP, len(same), STEP)):
            rows = np.stack([data[s:s + size] for s in starts[some].tolist()])
            bits = np.zeros((len(some), BLOCK, 32), np.uint8)
            bits[:, :, :width] = np.unpackbits(rows, axis=1, bitorder="little").reshape(
                len(some), BLOCK, width)
            values[some] = np.packbits(bits, bitorder="little").view("<u4").reshape(len(some), BLOCK)
    for at in np.flatnonzero(index["exceptions"]).tolist():
        begin, many = starts[at] + BLOCK * int(index["width"][at]) // 8, int(index["exceptions"][at])
        places = np.frombuffer(packed, "<u2", many, begin)
        values[at][places] = np.frombuffer(packed, "<u4", many, begin + 2 * many)
    values += index["least"][:, None]
    return values.reshape(-1)[:length]
