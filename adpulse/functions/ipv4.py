"""Dotted IPv4 text to numbers and /24 blocks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import strip_ws

# Four dot-separated decimal numbers of one to three digits.
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def ipv4_octets(text: Column) -> Column:
    """Array of four ints for a valid address (each 0 to 255), else NULL."""
    t = strip_ws(text)
    parts = F.transform(F.split(t, r"\."), lambda p: p.cast("int"))
    ok = t.rlike(IPV4_PATTERN) & F.forall(parts, lambda p: p <= 255)
    return F.when(ok, parts)


def ipv4_number(text: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid address, else NULL."""
    o = ipv4_octets(text)
    return (
        o[0].cast("bigint") * 16777216
        + o[1].cast("bigint") * 65536
        + o[2].cast("bigint") * 256
        + o[3].cast("bigint")
    )


def ipv4_plain(text: Column) -> Column:
    """The address in plain decimal form (no leading zeros), or NULL."""
    return F.array_join(F.transform(ipv4_octets(text), lambda p: p.cast("string")), ".")


def ipv4_subnet24(text: Column) -> Column:
    """``a.b.c.0/24`` of a valid address, or NULL."""
    o = ipv4_octets(text)
    return F.when(
        o.isNotNull(),
        F.concat_ws(".", o[0].cast("string"), o[1].cast("string"), o[2].cast("string"), F.lit("0/24")),
    )
