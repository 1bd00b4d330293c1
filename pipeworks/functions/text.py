"""Word splitting, tokenising and term hashing for document search.

Words are maximal runs of non-white-space characters, where white space is Unicode's
(no-break and ideographic spaces included) plus the ASCII separators U+001C–U+001F.
Tokens are maximal runs of two or more letters, digits or underscores of the lower-cased
text. A token's bucket is |MurmurHash3 x86_32 (seed 0) of its UTF-8 bytes| mod dim.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
DIM = 4096

_C1, _C2, _MASK = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF


def murmur3_32(data: bytes, seed: int = 0) -> int:
    """MurmurHash3 x86_32 of ``data`` as a signed 32-bit integer."""
    h = seed & _MASK
    n = len(data)
    end = n - n % 4
    for i in range(0, end, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * _C1) & _MASK
        k = ((k << 15) | (k >> 17)) & _MASK
        k = (k * _C2) & _MASK
        h ^= k
        h = ((h << 13) | (h >> 19)) & _MASK
        h = (h * 5 + 0xE6546B64) & _MASK
    tail = data[end:]
    k = 0
    if len(tail) == 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if tail:
        k ^= tail[0]
        k = (k * _C1) & _MASK
        k = ((k << 15) | (k >> 17)) & _MASK
        k = (k * _C2) & _MASK
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket_of(token: str, dim: int = DIM) -> int:
    return abs(murmur3_32(token.encode("utf-8"))) % dim


@pandas_udf(IntegerType())
def token_bucket(tokens: pd.Series) -> pd.Series:
    """Bucket per token; each distinct token of an Arrow batch is hashed once."""
    codes, uniques = pd.factorize(tokens)
    buckets = pd.Series([bucket_of(t) for t in uniques], dtype="int32")
    return pd.Series(buckets.to_numpy()[codes], dtype="int32")


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _ship() -> None:
    import sys

    from pipeworks.functions.shipping import ship_with_tasks

    ship_with_tasks(sys.modules[__name__])


_ship()
