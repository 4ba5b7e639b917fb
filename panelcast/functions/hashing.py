"""Signed feature hashing of the characters of a label.

Each character (code point) is hashed with 32-bit MurmurHash3 (x86
variant, seed 0) of its UTF-8 bytes; bucket ``|h| mod n`` gains +1 when
``h >= 0`` and -1 otherwise.  Only distinct characters are ever hashed,
so the Python part sees a few hundred values however large the table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_C1, _C2 = 0xCC9E2D51, 0x1B873593
_M32 = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _M32


def murmur3_32(data: bytes, seed: int = 0) -> int:
    """Signed 32-bit MurmurHash3 (x86_32) of ``data``."""
    h = seed & _M32
    n_blocks = len(data) // 4
    for i in range(n_blocks):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (_rotl((k * _C1) & _M32, 15) * _C2) & _M32
        h = ((_rotl(h ^ k, 13) * 5) + 0xE6546B64) & _M32
    tail = data[4 * n_blocks:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (_rotl((k * _C1) & _M32, 15) * _C2) & _M32
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _M32
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _M32
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def char_bucket_sign(ch: str, n: int) -> tuple[int, int]:
    h = murmur3_32(ch.encode("utf-8"))
    return abs(h) % n, (1 if h >= 0 else -1)


def char_hash_udf():
    """Arrow-batched UDF: a character -> its signed MurmurHash3 value."""
    @F.pandas_udf(T.LongType())
    def char_hash(chars: pd.Series) -> pd.Series:
        return chars.map(lambda c: murmur3_32(c.encode("utf-8")) if c is not None else None).astype("Int64")
    return char_hash
