"""Keyed deterministic tokens: HMAC-SHA256 (RFC 2104) built from ``sha2``.

Spark has no HMAC function, so the inner and outer pads are derived from the key on
the driver and folded into the plan as binary literals. The token of a value is the
64 lower-case hex digits of HMAC-SHA256 over its stripped UTF-8 bytes; blank values
give "". One key serves every column, so tokens of one value join across tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import col_of, is_blank, py_strip

_BLOCK = 64


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """Inner and outer pads of RFC 2104 for SHA-256."""
    if not key:
        raise ValueError("masking key must not be empty")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    ipad = bytes(b ^ 0x36 for b in key)
    opad = bytes(b ^ 0x5C for b in key)
    return ipad, opad


def hmac_sha256_hex(value: Column, key: bytes) -> Column:
    """HMAC-SHA256 of the UTF-8 bytes of ``value`` as lower-case hex."""
    ipad, opad = hmac_pads(key)
    inner = F.sha2(F.concat(F.lit(ipad), F.encode(value, "UTF-8")), 256)
    return F.sha2(F.concat(F.lit(opad), F.unhex(inner)), 256)


def token(c: Column | str, key: bytes) -> Column:
    """Token of a text column: "" when blank, else HMAC of the stripped value. Never null."""
    c = col_of(c)
    return F.when(is_blank(c), F.lit("")).otherwise(hmac_sha256_hex(py_strip(c), key))


def join_token(c: Column | str, key: bytes) -> Column:
    """Token usable as a join key: null instead of "" so blank ids never match."""
    t = token(c, key)
    return F.when(t != F.lit(""), t)
