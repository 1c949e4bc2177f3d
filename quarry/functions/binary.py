"""Decoding binary cell keys and values with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2**31
_TWO_32 = 2**32


def be_int32(value: Column) -> Column:
    """A 4-byte big-endian two's-complement integer; null unless exactly 4 bytes.

    ``hex`` then ``conv`` gives the unsigned value, from which 2^32 is taken
    when the sign bit is set: hex 00000100 is 256 and FFFFFFFF is -1.
    """
    unsigned = F.conv(F.hex(value), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(_TWO_31), unsigned - F.lit(_TWO_32)).otherwise(unsigned)
    return F.when(F.octet_length(value) == 4, signed.cast("int"))


def int32_be(value: Column) -> Column:
    """The inverse of :func:`be_int32`: an int as 4 big-endian bytes."""
    unsigned = F.pmod(value.cast("bigint"), F.lit(_TWO_32))
    return F.unhex(F.lpad(F.conv(unsigned.cast("string"), 10, 16), 8, "0"))
