"""Golomb-Rice codes for sorted whole numbers: each gap to the number before it takes about
its own bits and two more, so a list of hashes shrinks as it grows denser."""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QB")


def encoded(values: np.ndarray) -> bytes:
    """The code of ascending unsigned numbers below 2**63."""
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    low = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
    # High parts in unary, each ended by a one, then the low parts of fixed width.
    unary = np.zeros(int((gaps >> np.uint64(low)).sum()) + len(gaps), bool)
    unary[np.cumsum((gaps >> np.uint64(low)).astype(np.int64) + 1) - 1] = True
    fixed = gaps[:, None] >> np.arange(low, dtype=np.uint64) & np.uint64(1)
    return _HEADER.pack(len(gaps), low) + np.packbits(unary).tobytes() + np.packbits(fixed.astype(bool)).tobytes()


def decoded(code: bytes) -> np.ndarray:
    """The numbers behind a code, as uint64."""
    count, low = _HEADER.unpack_from(code)
    body = np.frombuffer(code, np.uint8, offset=_HEADER.size)
    width = -(-count * low // 8)
    unary = np.flatnonzero(np.unpackbits(body[: len(body) - width]))
    high = np.diff(unary, prepend=-1).astype(np.uint64) - np.uint64(1)
    fixed = np.unpackbits(body[len(body) - width :], count=count * low).reshape(count, low)
    gaps = (high << np.uint64(low)) + (fixed.astype(np.uint64) << np.arange(low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)
