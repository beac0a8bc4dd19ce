"""HMAC (RFC 2104) as Spark column expressions.

Spark has hash functions but no HMAC.  HMAC(K, m) = H((K' ^ opad) || H((K'
^ ipad) || m)), where K' is the key padded with zeros to the hash block size
(or hashed first when longer).  The padded keys are derived once on the
driver from the secret and enter the plan as binary literals; the two
hashes run per row inside the JVM.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block sizes in bytes of the supported hashes.
BLOCK_SIZE = {"sha1": 64, "sha256": 64, "sha512": 128}


def _padded_keys(secret: bytes, algorithm: str) -> tuple[bytes, bytes]:
    block = BLOCK_SIZE[algorithm]
    key = secret
    if len(key) > block:
        key = hashlib.new(algorithm, key).digest()
    key = key.ljust(block, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def _hex_digest(data: Column, algorithm: str) -> Column:
    if algorithm == "sha1":
        return F.sha1(data)
    return F.sha2(data, int(algorithm[3:]))


def hmac_hex(message: Column, secret: str | bytes, algorithm: str) -> Column:
    """Lower-case hex HMAC of a binary column."""
    key = secret.encode("utf-8") if isinstance(secret, str) else secret
    inner_key, outer_key = _padded_keys(key, algorithm)
    inner = F.unhex(_hex_digest(F.concat(F.lit(bytearray(inner_key)), message), algorithm))
    return _hex_digest(F.concat(F.lit(bytearray(outer_key)), inner), algorithm)
