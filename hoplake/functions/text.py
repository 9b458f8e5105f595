"""Expressions that normalise text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    initcap,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    trim,
    when,
)


def title_case(text: Column | str) -> Column:
    """Trim spaces and capitalise each space-separated word, so `` ELM-HAVEN`` becomes ``Elm-haven``."""
    return initcap(lower(trim(text)))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def null_if_blank(text: Column) -> Column:
    """Convert empty or space-only strings to null, leaving other values untrimmed."""
    return when(trim(text) != "", text)


def normalise_place_name(text: Column | str) -> Column:
    """Normalise a place name for silver: trimmed, title-cased, and null if empty."""
    return null_if_empty(title_case(text))


def ascii_digits(text: Column | str) -> Column:
    """Keep only the digits 0 to 9. The result is a string, which preserves leading zeros."""
    return regexp_replace(text, "[^0-9]+", "")


def letters_and_digits(text: Column | str) -> Column:
    """Lower-case text and keep only its Unicode letters and decimal digits."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def extract_words(text: Column | str) -> Column:
    """Tokenise text into an array of lower-cased letter sequences."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def code_shape(code: Column | str) -> Column:
    """Return a code's format mask, with ``A`` for each ASCII letter and ``9`` for each ASCII digit."""
    return regexp_replace(regexp_replace(code, "[A-Za-z]", "A"), "[0-9]", "9")


def whole_number(text: Column, min_digits: int = 1, max_digits: int = 9) -> Column:
    """Parse a string of ASCII digits as an int. Return null if it contains signs, spaces or other characters."""
    return when(
        text.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), text.try_cast("int")
    )


def is_blank_line(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def _strip_url_prefix(url: Column | str) -> Column:
    return regexp_replace(lower(url), r"\A(https?://)?(www\.)?", "")


def _null_if_no_dot(text: Column) -> Column:
    return when(text.contains("."), text)


def url_host(url: Column | str) -> Column:
    """Extract the lower-cased host without ``www.``. Placeholders with no dot, like ``coming soon``, become null."""
    return _null_if_no_dot(regexp_extract(_strip_url_prefix(url), r"\A[^/:?#]*", 0))


def url_site(url: Column | str) -> Column:
    """Lower-case a URL and strip its scheme, ``www.`` and trailing slashes. Return null if no dot remains."""
    return _null_if_no_dot(rtrim(_strip_url_prefix(url), lit("/")))


def usable_phone(digits: Column, min_length: int = 7) -> Column:
    """Return the phone number, or null if it cannot identify a business (too short or one repeated digit)."""
    has_distinct_digits = replace(digits, left(digits, lit(1))) != ""
    return when((length(digits) >= min_length) & has_distinct_digits, digits)
