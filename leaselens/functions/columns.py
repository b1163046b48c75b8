"""Scalar column expressions.

Everything here is a composition of built-in Spark SQL functions so that it
stays inside whole-stage code generation.  ANSI mode is on by default in Spark
4, so parsing uses ``try_*`` forms and explicit validation instead of casts
that throw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaselens.config import SENTINEL, as_of_text

# one decimal octet 0-255 written with 1 to 3 digits
_OCTET = r"([01]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

# weekday, month, day, HH:MM:SS and four-digit year, separated by white space
_LEASE_TIME = r"^\S+\s+[A-Za-z]{3}\s+[0-9]{1,2}\s+[0-9]{2}:[0-9]{2}:[0-5][0-9]\s+[0-9]{4}\z"

_WS = " \t\n\r\u000b\u000c"

# English month abbreviations in calendar order, in lower case: ``initcap``
# looks for word boundaries in every text, which costs more than all other parsing.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(text) -> Column:
    """A TIMESTAMP_NTZ literal from ``YYYY-MM-DD HH:MM:SS`` text."""
    return F.expr(f"TIMESTAMP_NTZ'{as_of_text(text)}'")


def sentinel() -> Column:
    """The reservation lease time, 1970-01-01 00:00:01."""
    return ts_literal(SENTINEL)


def fold(c) -> Column:
    """Comparison key that ignores case and trailing blanks.

    The service's text comparisons behave like a case-insensitive collation
    that ignores trailing spaces, so keys are compared on ``lower(rtrim(x))``.
    """
    return F.lower(F.rtrim(_col(c)))


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(_WS))


def valid_ip_text(c) -> Column:
    """True when the trimmed text is four dot-separated decimal octets 0-255.

    NULL input gives false, never NULL, so the result can drive ``when``.
    """
    return F.coalesce(strip_ws(c).rlike(_IPV4), F.lit(False))


def ip_parts(c) -> Column:
    """The four octets of dotted text, NULL when the text is not valid."""
    return F.when(valid_ip_text(c), F.split(strip_ws(c), r"\."))


def ip_from_parts(parts) -> Column:
    """Unsigned IPv4 number of ``ip_parts``."""
    num = F.lit(0).cast("long")
    for i, weight in enumerate((16777216, 65536, 256, 1)):
        num = num + F.get(_col(parts), i).try_cast("long") * F.lit(weight)
    return num


def ip_from_text(c) -> Column:
    """Unsigned IPv4 number of dotted text, NULL when the text is not valid."""
    return ip_from_parts(ip_parts(c))


def ip_text(c) -> Column:
    """Dotted decimal text of an unsigned IPv4 number; NULL stays NULL.

    ``concat`` (not ``concat_ws``) so that a NULL number gives NULL text.
    """
    n = _col(c)
    parts = []
    for shift in (24, 16, 8, 0):
        parts.append(F.shiftright(n, shift).bitwiseAND(255).cast("string"))
        if shift:
            parts.append(F.lit("."))
    return F.concat(*parts)


def lease_time_parts(c) -> Column:
    """Weekday, month, day, time and year of a lease time text, NULL when it has another form."""
    t = strip_ws(c)
    return F.when(t.rlike(_LEASE_TIME), F.split(t, r"\s+", 5))


def lease_time_from_parts(parts) -> Column:
    """The time that ``lease_time_parts`` give, NULL for impossible dates."""
    p = _col(parts)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.get(p, 1)))
    # ISO text cast to TIMESTAMP_NTZ: no time zone is involved, so a wall-clock
    # time is kept exactly in any session zone; try_cast gives NULL for
    # impossible dates such as Feb 30.
    iso = F.concat(F.get(p, 4), F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"),
                   F.lpad(F.get(p, 2), 2, "0"), F.lit(" "), F.get(p, 3))
    return iso.try_cast("timestamp_ntz")


def lease_time_from_text(c) -> Column:
    """Parse the firewall's lease time text, e.g. ``Mon Mar  4 09:00:00 2024\\n``.

    Surrounding white space is removed and inner runs of white space count as
    one.  The weekday is not checked.  Unreadable text (junk, impossible dates,
    empty text) gives NULL; callers decide what NULL input means.
    """
    return lease_time_from_parts(lease_time_parts(c))


def wall_hour(c) -> Column:
    """Start of the wall-clock hour of a TIMESTAMP_NTZ (no time zone involved)."""
    ts = _col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def wall_day(c) -> Column:
    """Midnight of the wall-clock day of a TIMESTAMP_NTZ, as TIMESTAMP_NTZ."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def name_of(display_name="display_name", hostname="hostname") -> Column:
    """The exported name: the display name when set, else the host name."""
    return F.coalesce(_col(display_name), _col(hostname))


def is_named(display_name="display_name", hostname="hostname") -> Column:
    """A device is named when it has a display name ('' counts) or a real host name.

    The host name ``blank`` (any case, trailing blanks ignored) means none was
    reported.  NULL in both gives false.
    """
    return F.coalesce(
        _col(display_name).isNotNull() | (fold(hostname) != F.lit("blank")),
        _col(display_name).isNotNull(),
    )


def is_reserved(lease_time="lease_time") -> Column:
    """True when the lease time is the reservation sentinel (NULL gives false)."""
    return F.coalesce(_col(lease_time) == sentinel(), F.lit(False))


def mac_hex(c) -> Column:
    """Upper-case hex digits of a MAC, NULL unless they are exactly 12 digits.

    Surrounding blanks and the usual separators (``:``, ``-``, ``.``) are
    removed first.
    """
    h = F.upper(F.regexp_replace(strip_ws(c), r"[:.\-]", ""))
    return F.when(h.rlike(r"^[0-9A-F]{12}$"), h)
