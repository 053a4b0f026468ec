"""IPv4 address parsing without UDFs.

An address is valid only as exactly four dot-separated groups of one to three
ASCII digits, each 0 to 255, with nothing around it. Its number is
a*2^24 + b*2^16 + c*2^8 + d.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

STATUS_MISSING = "missing"
STATUS_UNSUPPORTED = "unsupported"
STATUS_MALFORMED = "malformed"
STATUS_RESOLVED = "resolved"
STATUS_NO_MATCH = "no_match"


def ipv4_number(ip: Column) -> Column:
    """The address as a bigint, or NULL when the text is not a strict dotted quad.

    The shape is checked before any part is cast, so bad input never raises
    under ANSI mode.
    """
    parts = F.split(ip, r"\.")
    octets = [F.when(ip.rlike(_DOTTED_QUAD), parts.getItem(i).cast("bigint")) for i in range(4)]
    in_range = octets[0].between(0, 255) & octets[1].between(0, 255) & octets[2].between(0, 255) & octets[3].between(0, 255)
    number = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(in_range, number)


def address_status(ip: Column, number: Column) -> Column:
    """Why an address can or cannot be located before any range lookup.

    Returns 'missing', 'unsupported' (IPv6, including mapped IPv4),
    'malformed', or NULL when the address parsed and awaits the range lookup.
    """
    return (
        F.when(ip.isNull(), STATUS_MISSING)
        .when(ip.contains(":"), STATUS_UNSUPPORTED)
        .when(number.isNull(), STATUS_MALFORMED)
    )


def ipv4_prefix16(number: Column) -> Column:
    """The /16 block of an address, used as an equi-join key for range lookups."""
    return F.shiftright(number, 16)
