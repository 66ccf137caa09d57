"""Text cleaning rules for message texts.

The cleaning is six regular-expression steps applied in a fixed order, exactly once:
links, mentions, non-ASCII characters, punctuation, lower-casing, whitespace. The order
matters and the result is not idempotent (``HTTP://A.COM/b`` cleans to ``httpacomb``,
which a second pass would delete), so callers clean raw text only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() defines it: the 29 code points below, as the body of a
# regex character class that Java regex and RE2 both accept.
WS = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

URL_PATTERN = f"http[^{WS}]+"
MENTION_PATTERN = f"@[^{WS}]+"
NON_ASCII_PATTERN = r"[^\x00-\x7F]+"
PUNCTUATION_PATTERN = f"[^A-Za-z0-9_{WS}]"
WS_RUN_PATTERN = f"[{WS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_urls(c: Column | str) -> Column:
    """Delete lower-case ``http`` and the longest following run of non-whitespace.

    Case-sensitive, matches inside words, and needs at least one more character, so
    ``HTTP://x``, ``www.x`` and a bare ``http`` survive."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def remove_mentions(c: Column | str) -> Column:
    """Delete ``@`` and the longest following run of non-whitespace (also e-mail domains)."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def remove_non_ascii(c: Column | str) -> Column:
    """Delete every code point above U+007F; nothing is transliterated."""
    return F.regexp_replace(_col(c), NON_ASCII_PATTERN, "")


def remove_punctuation(c: Column | str) -> Column:
    """Keep only ASCII letters, digits, underscore and whitespace (input expected ASCII)."""
    return F.regexp_replace(_col(c), PUNCTUATION_PATTERN, "")


def normalize_text(c: Column | str) -> Column:
    """Lower-case, collapse each whitespace run to one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), WS_RUN_PATTERN, " "))


# Steps 3 and 4 together: after non-ASCII characters are gone only ASCII whitespace is
# left, so keeping ASCII letters, digits, underscore and ASCII whitespace in one pass gives
# the same text as the two steps in turn.
ASCII_WS = r"\x09-\x0D\x1C-\x20"
# What goes is named by its ranges: searching for the excluded characters of a negated class
# takes several times as long.
NOT_ASCII_WORD_OR_SPACE = r"[\x00-\x08\x0E-\x1B\x21-\x2F\x3A-\x40\x5B-\x5E\x60\x7B-\x{10FFFF}]+"
ASCII_WS_RUN = f"[{ASCII_WS}]+"


def clean_text(c: Column | str) -> Column:
    """All six cleaning steps in order. Null stays null; an empty result is kept.

    Steps 3 and 4 run as one pass, and the final whitespace step needs only the ASCII
    whitespace class, since nothing else survives."""
    kept = F.regexp_replace(remove_mentions(remove_urls(c)), NOT_ASCII_WORD_OR_SPACE, "")
    return F.trim(F.regexp_replace(F.lower(kept), ASCII_WS_RUN, " "))


def tokenize(clean: Column | str) -> Column:
    """Split cleaned text at its single spaces. Null and ``''`` give an empty array."""
    clean = _col(clean)
    return F.when(
        clean.isNull() | (clean == ""), F.array().cast("array<string>")
    ).otherwise(F.split(clean, " "))
