"""Text cleaning, measures and pseudonyms as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.schemas import MONEY

# An e-mail-like token: word characters, '@', word characters, '.', word characters
# (word character = ASCII letter, digit or '_').
EMAIL_PATTERN = r"[A-Za-z0-9_]+@[A-Za-z0-9_]+\.[A-Za-z0-9_]+"
# Everything that is not a Hangul syllable, ASCII letter, digit or ASCII whitespace.
NOT_KEPT_PATTERN = "[^\\uAC00-\\uD7A3A-Za-z0-9 \\t\\n\\x0B\\f\\r]"
# Two or more ASCII whitespace characters in a row.
WHITESPACE_RUN_PATTERN = "[ \\t\\n\\x0B\\f\\r]{2,}"


def has_email(text: Column) -> Column:
    """True when the text contains an e-mail-like token; False for NULL."""
    return F.coalesce(text.rlike(EMAIL_PATTERN), F.lit(False))


def clean_name(text: Column) -> Column:
    """Keep Hangul syllables, ASCII letters, digits and whitespace; squeeze whitespace runs."""
    spaced = F.regexp_replace(text, NOT_KEPT_PATTERN, " ")
    return F.regexp_replace(spaced, WHITESPACE_RUN_PATTERN, " ")


def amount(text: Column) -> Column:
    """Decimal(18,2) of a price text, rounded half up; 0 when NULL or unreadable."""
    wide = F.trim(text).try_cast("decimal(38,18)")
    return F.coalesce(F.round(wide, 2).try_cast(MONEY), F.lit(0).cast(MONEY))


def price_or_null(text: Column) -> Column:
    """Decimal(18,2) of a price text, NULL when it is not a number."""
    wide = F.trim(text).try_cast("decimal(38,18)")
    return F.round(wide, 2).try_cast(MONEY)


def salted_sha512(value: Column, salt: str) -> Column:
    """Lowercase hex SHA-512 of the UTF-8 bytes of ``salt`` followed by ``value``."""
    return F.sha2(F.concat(F.lit(salt), value), 512)
