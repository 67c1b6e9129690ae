"""HMAC (RFC 2104) implemented with Spark's built-in hash functions.

Keys are columns, never literals, so they do not appear in query plans or event logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The supported hash functions and their block sizes in bytes.
BLOCK_BYTES = {"sha1": 64, "sha256": 64, "sha512": 128}

_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def prepare_hmac_key(secret: Column, algorithm: str) -> Column:
    """Derive the inner and outer padded keys of a binary secret. Compute once per secret, not per message."""
    block_bytes = BLOCK_BYTES[algorithm]
    key = F.when(F.length(secret) > block_bytes, _digest(secret, algorithm)).otherwise(
        secret
    )
    key_bytes = F.regexp_extract_all(
        F.rpad(F.hex(key), 2 * block_bytes, "0"), F.lit(".."), 0
    )

    def xor_key(pad: int) -> Column:
        def xor_byte(byte: Column) -> Column:
            return F.lpad(
                F.hex(F.conv(byte, 16, 10).cast("int").bitwiseXOR(pad)), 2, "0"
            )

        return F.unhex(F.array_join(F.transform(key_bytes, xor_byte), ""))

    return F.struct(
        xor_key(_INNER_PAD).alias("inner"), xor_key(_OUTER_PAD).alias("outer")
    )


def hmac(message: Column, key: Column, algorithm: str) -> Column:
    """Compute the binary HMAC of a binary message using a key from :func:`prepare_hmac_key`."""
    inner_digest = _digest(F.concat(key["inner"], message), algorithm)
    return _digest(F.concat(key["outer"], inner_digest), algorithm)


def _digest(data: Column, algorithm: str) -> Column:
    if algorithm == "sha1":
        return F.unhex(F.sha1(data))
    return F.unhex(F.sha2(data, int(algorithm.removeprefix("sha"))))
