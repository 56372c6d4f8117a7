"""Text cleaning and labelling expressions for staged rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space).  Written with \x{...} escapes, which Java regexes and
# RE2 both understand.
WHITESPACE_CLASS = (r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# The same characters as a plain string, for trimming without a regex.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# Characters stripped from both ends of a cell, one pass per group, in this
# order, after the white space: double quotes, braces, parentheses.
CLEANING_PASSES = ('"', "{}", "()")

_HEX32 = r"\A[0-9A-Fa-f]{32}\z"
_HEX_8_4_4_4_12 = r"\A[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"
# Text that starts like an ISO date: four digits, two digits, two digits, dash-separated.
ISO_DATE_PREFIX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tab and no-break space too)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Strip white space, then quotes, then braces, then parentheses from both ends.

    Each pass runs once and removes any run of its characters, balanced or
    not, so ``Acme (UK)`` becomes ``Acme (UK`` and ``{ x }`` becomes `` x ``.
    NULL stays NULL; a blank cell becomes the empty string.
    """
    out = strip_whitespace(c)
    for chars in CLEANING_PASSES:
        out = F.btrim(out, F.lit(chars))
    return out


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or all-white-space text; otherwise the value unchanged."""
    c = _col(c)
    return F.when(strip_whitespace(c) != F.lit(""), c)


def normalize_guid(c: Column | str) -> Column:
    """Lower-case 8-4-4-4-12 form of a GUID given as 32 hex digits, hyphenated or not.

    Anything else becomes NULL, so an invalid GUID never drops its row.
    """
    c = _col(c)
    digits = F.lower(F.translate(c, "-", ""))
    canonical = F.regexp_replace(digits, r"\A(.{8})(.{4})(.{4})(.{4})(.{12})\z", "$1-$2-$3-$4-$5")
    return F.when(c.rlike(_HEX32) | c.rlike(_HEX_8_4_4_4_12), canonical)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a NULL part counts as empty and the space stays."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def channel_label(online_flag: Column | str) -> Column:
    """'Online' when the flag is true; 'Offline' when it is false or NULL."""
    return F.when(_col(online_flag), F.lit("Online")).otherwise(F.lit("Offline"))


def record_id(c: Column | str) -> Column:
    """A key as plain decimal text for a log, or the word NULL when it is missing."""
    return F.coalesce(_col(c).cast("string"), F.lit("NULL"))


def as_text(c: Column | str) -> Column:
    """A document column as unbounded text, never parsed or cut."""
    return _col(c).cast("string")


def format_timestamp(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp rendered with a datetime pattern (to the second by default)."""
    return F.date_format(_col(c), pattern)


def has_iso_date_prefix(c: Column | str) -> Column:
    """True when text starts with four digits, '-', two digits, '-', two digits."""
    return _col(c).rlike(ISO_DATE_PREFIX)


def date_shape(c: Column | str) -> Column:
    """The text with each decimal digit as '9' and each letter as 'A'; other characters stay."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"\p{Nd}", "9"), r"\p{L}", "A")
