"""Column expressions for directory data: attributes, DNs, security ids, times, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100 ns ticks between 1601-01-01 and 1970-01-01, in microseconds.
_TICKS_EPOCH_OFFSET_MICROS = 11644473600000000
# Microseconds of 0001-01-01 and 9999-12-31T23:59:59.999999 since 1970, the range a
# timestamp can hold.
_MIN_MICROS = -62135596800000000
_MAX_MICROS = 253402300799999999
_NEVER_TICKS = 9223372036854775807


def attr_values(name: str, attrs: str | Column = "attributes") -> Column:
    """All values of a multi-valued attribute; empty when absent."""
    col = F.col(attrs) if isinstance(attrs, str) else attrs
    return F.coalesce(F.try_element_at(col, F.lit(name)), F.array().cast("array<string>"))


def attr(name: str, attrs: str | Column = "attributes") -> Column:
    """A scalar attribute: its first value, NULL when absent."""
    col = F.col(attrs) if isinstance(attrs, str) else attrs
    return F.get(F.try_element_at(col, F.lit(name)), 0)


def has_class(name: str, attrs: str | Column = "attributes") -> Column:
    """Whether ``objectClass`` holds ``name``, ignoring case."""
    target = name.lower()
    return F.exists(attr_values("objectClass", attrs), lambda c: F.lower(c) == F.lit(target))


def dn_parts(dn: Column) -> Column:
    """Components of a DN, split on commas not escaped by a backslash, trimmed."""
    return F.transform(F.split(dn, r"(?<!\\),"), lambda p: F.trim(p))


def _rdn_values(dn: Column, kind: str) -> Column:
    prefix = kind.upper() + "="
    size = len(prefix)
    parts = F.filter(dn_parts(dn), lambda p: F.upper(F.substring(p, 1, size)) == F.lit(prefix))
    return F.transform(parts, lambda p: F.substring(p, size + 1, F.length(p)))


def first_rdn_value(dn: Column, kind: str) -> Column:
    """Value of the first ``kind=`` component of a DN (``OU``, ``CN``); NULL if none."""
    return F.get(_rdn_values(dn, kind), 0)


def ou_values(dn: Column) -> Column:
    """All ``OU=`` values of a DN, leaf first, escapes kept."""
    return _rdn_values(dn, "OU")


def unescape_dn_value(value: Column) -> Column:
    """Drop the backslash of each escaped character (``Doe\\, Ann`` -> ``Doe, Ann``)."""
    return F.regexp_replace(value, r"\\(.)", "$1")


def parent_dn(dn: Column) -> Column:
    """The DN without its first component."""
    parts = F.split(dn, r"(?<!\\),")
    return F.when(F.size(parts) > 1,
                  F.array_join(F.slice(parts, 2, F.size(parts)), ",")).otherwise(F.lit(None))


def ticks_to_timestamp(text: Column) -> Column:
    """100 ns ticks since 1601 (as text) to a UTC timestamp.

    0, the 'never' value 9223372036854775807, unparsable text and values outside
    the timestamp range are NULL.
    """
    ticks = _try_bigint(text)
    # Decimal division keeps all 19 digits; a double would round the microseconds.
    micros = (F.floor(ticks.cast("decimal(20,0)") / F.lit(10)).cast("bigint")
              - F.lit(_TICKS_EPOCH_OFFSET_MICROS))
    ok = (ticks.isNotNull() & (ticks != 0) & (ticks != F.lit(_NEVER_TICKS))
          & (micros >= F.lit(_MIN_MICROS)) & (micros <= F.lit(_MAX_MICROS)))
    return F.when(ok, F.timestamp_micros(micros))


def _try_bigint(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed).try_cast("bigint")


def generalized_time(text: Column) -> Column:
    """Directory generalized time (``20250324013920.0Z``) to a UTC timestamp."""
    digits = F.regexp_extract(text, r"^\s*([0-9]{14})(?:\.[0-9]+)?Z?\s*$", 1)
    return F.when(digits != "", F.try_to_timestamp(F.concat(digits, F.lit("Z")),
                                                   F.lit("yyyyMMddHHmmssX")))


def directory_time(text: Column) -> Column:
    """A directory time in either encoding: generalized time, else ticks since 1601."""
    return F.coalesce(generalized_time(text), ticks_to_timestamp(text))


def account_control(text: Column) -> Column:
    """``userAccountControl`` as a number; unparsable or absent means 0 (no flags)."""
    return F.coalesce(_try_bigint(text), F.lit(0).cast("bigint"))


def flag_set(uac: Column, bit: int) -> Column:
    """Whether ``bit`` is set in an account-control value."""
    return uac.bitwiseAND(F.lit(bit)) != 0


def decode_sid(hex_text: Column) -> Column:
    """Hex of a binary security id to ``S-rev-authority-sub1-…``; NULL if malformed.

    Layout: revision byte, sub-authority count byte, 6-byte big-endian
    authority, then that many little-endian 32-bit sub-authorities.
    """
    h = F.lower(F.trim(hex_text))
    count = F.conv(F.substring(h, 3, 2), 16, 10).cast("int")
    well_formed = (h.rlike(r"^([0-9a-f]{2})+$") & (F.length(h) >= 16)
                   & (F.length(h) == F.lit(16) + count * 8))
    revision = F.conv(F.substring(h, 1, 2), 16, 10)
    authority = F.conv(F.substring(h, 5, 12), 16, 10)
    idx = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))

    def sub(i: Column) -> Column:
        start = i * 8 + 17
        little = F.concat(F.substring(h, start + 6, 2), F.substring(h, start + 4, 2),
                          F.substring(h, start + 2, 2), F.substring(h, start, 2))
        return F.conv(little, 16, 10)

    subs = F.transform(idx, sub)
    text = F.concat(F.lit("S-"), revision, F.lit("-"), authority, F.lit("-"),
                    F.array_join(subs, "-"))
    return F.when(well_formed, text)
