"""Text expressions for cleaning and profiling comments. Nulls propagate unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Regex character class body for whitespace: Unicode White_Space plus the four ASCII separators.
# The JVM matches the named property about ten times faster than an explicit list of code points.
WHITE_SPACE = r"\x1c\x1d\x1e\x1f\p{IsWhite_Space}"

# URL patterns for lowercase text. The range from "$" to "_" covers digits and most punctuation.
HTTP_LINK = r"https?://[!a-z$-_]+"
WWW_LINK = r"www\.[!a-z$-_]+"

# Regex character class body for word characters kept by cleaning: ASCII letters, digits and "!?.,".
PLAIN_CHARACTERS = r"\p{Alnum}!?.,"

# The characters that count as punctuation.
PUNCTUATION = ".,!?;:\"'()[]{}-"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(f"[^{WHITE_SPACE}]")


def has_edge_space(text: Column) -> Column:
    """Check whether the text has a leading or trailing ASCII space."""
    return text.startswith(" ") | text.endswith(" ")


def has_newline(text: Column) -> Column:
    """Check whether the text contains a line feed."""
    return text.contains("\n")


def has_url(text: Column) -> Column:
    """Check whether the text contains a URL with a lowercase http or https scheme."""
    return text.rlike(HTTP_LINK)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_extract(text, f"(?s)^[{WHITE_SPACE}]*+(.*[^{WHITE_SPACE}])", 1)


def normalize_whitespace(text: Column) -> Column:
    """Strip the text and replace line feeds with spaces."""
    return replace(strip(text), lit("\n"), lit(" "))


def words(text: Column) -> Column:
    """Split the text into whitespace-delimited words, preserving order."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def remove_links(lower_text: Column) -> Column:
    """Remove http(s) URLs, then www URLs, from lowercase text."""
    return regexp_replace(regexp_replace(lower_text, HTTP_LINK, ""), WWW_LINK, "")


def count_links(lower_text: Column) -> Column:
    """Count the URLs that :func:`remove_links` would remove."""
    remaining_text = regexp_replace(lower_text, HTTP_LINK, "")
    return regexp_count(lower_text, lit(HTTP_LINK)) + regexp_count(
        remaining_text, lit(WWW_LINK)
    )


def remove_special_characters(text: Column) -> Column:
    """Remove emoji, non-ASCII letters and symbols without inserting a separator."""
    return regexp_replace(text, f"[^{PLAIN_CHARACTERS}{WHITE_SPACE}]+", "")


def has_plain_word(text: Column) -> Column:
    """Check whether :func:`extract_plain_words` would return at least one word."""
    return text.rlike(f"[{PLAIN_CHARACTERS}]")


def extract_plain_words(text: Column) -> Column:
    """Return the words left after :func:`remove_special_characters`, preserving order."""
    return regexp_extract_all(
        remove_special_characters(text), lit(f"[{PLAIN_CHARACTERS}]+"), 0
    )


def normal_words(text: Column) -> Column:
    """Lowercase the text, remove URLs and special characters, and split it into words."""
    return extract_plain_words(remove_links(lower(text)))


def count_punctuation(text: Column) -> Column:
    """Count the punctuation characters in the text."""
    escaped_chars = "".join(f"\\{char}" for char in PUNCTUATION)
    return regexp_count(text, lit(f"[{escaped_chars}]"))


def comment_validation_error(text: Column) -> Column:
    """Return an error code for a null or blank comment, or null if the comment can be scored."""
    return when(text.isNull(), "null_comment").when(is_blank(text), "empty_comment")
