"""IPv4 text to integer, validity and /16 bucket keys as column expressions.

Only a plain dotted quad counts as an address: four runs of ASCII digits
separated by dots, each 0-255 (leading zeros allowed), with nothing before
or after.  IPv6, empty text, a leading space or a trailing newline are not
addresses and give NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end; $ would also accept a trailing newline.
IPV4_PATTERN = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"

# Number of addresses in a /16 network, the default bucket width.
SLASH16_WIDTH = 65536


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _octets(ip: Column | str) -> list[Column]:
    """The four dot-separated parts as longs; one regex test, then plain slicing.

    Only meaningful once the text matched ``IPV4_PATTERN``.
    """
    ip = _col(ip)
    parts = [
        F.substring_index(ip, ".", 1),
        F.substring_index(F.substring_index(ip, ".", 2), ".", -1),
        F.substring_index(F.substring_index(ip, ".", 3), ".", -1),
        F.substring_index(ip, ".", -1),
    ]
    return [p.try_cast("long") for p in parts]


def is_ipv4(ip: Column | str) -> Column:
    """True for a valid dotted quad, False for any other text, NULL for NULL."""
    ip = _col(ip)
    octets = _octets(ip)
    ok = ip.rlike(IPV4_PATTERN)
    for o in octets:
        ok = ok & F.coalesce(o <= 255, F.lit(False))
    return F.when(ip.isNull(), F.lit(None).cast("boolean")).otherwise(ok)


def ipv4_to_int(ip: Column | str) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d as a long, NULL unless ``is_ipv4``."""
    a, b, c, d = _octets(ip)
    value = a * 16777216 + b * 65536 + c * 256 + d
    return F.when(F.coalesce(is_ipv4(ip), F.lit(False)), value)


def ip_bucket(ip_int: Column | str, width: int = SLASH16_WIDTH) -> Column:
    """The start of the ``width``-sized block holding an integer address."""
    n = _col(ip_int)
    return n - n % F.lit(width)


def int_to_ipv4(n: Column | str) -> Column:
    """Dotted-quad text of an integer address (the inverse of ``ipv4_to_int``)."""
    n = _col(n)
    parts = [F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.when((n >= 0) & (n <= 4294967295), F.concat_ws(".", *parts))
