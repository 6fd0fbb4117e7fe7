"""Derive the network prefix of an IP address."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    substring_index,
    trim,
    when,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A(?:::ffff:)?((?:{_OCTET}\.){{3}}){_OCTET}\z"

_HEXTET = "[0-9a-f]{1,4}"
_OPTIONAL_HEXTETS = f"({_HEXTET}(:{_HEXTET}){{0,6}})?"
_FULL_IPV6 = rf"\A{_HEXTET}(:{_HEXTET}){{7}}\z"
_COMPRESSED_IPV6 = rf"\A{_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS}\z"


def network(ip_column: str = "ip") -> Column:
    """Return the /24 prefix of an IPv4 address or the /64 of an IPv6 address, otherwise null.

    Surrounding spaces, case, IPv6 leading zeros and ``::`` compression are normalized.
    """
    ip = lower(trim(ip_column))

    def extract_hextets(part: Column) -> Column:
        return regexp_extract_all(part, lit("0*([0-9a-f]+)"))

    def to_ipv6_prefix(hextets: Column) -> Column:
        return concat(array_join(F.slice(hextets, 1, 4), ":"), lit("::/64"))

    head, tail = (extract_hextets(substring_index(ip, "::", side)) for side in (1, -1))
    num_omitted = 8 - size(head) - size(tail)
    expanded = concat(head, array_repeat(lit("0"), num_omitted), tail)
    return (
        when(ip.rlike(_IPV4), concat(regexp_extract(ip, _IPV4, 1), lit("0/24")))
        .when(ip.rlike(_FULL_IPV6), to_ipv6_prefix(extract_hextets(ip)))
        .when(ip.rlike(_COMPRESSED_IPV6) & (num_omitted > 0), to_ipv6_prefix(expanded))
    )
