"""Text expressions: white space, question splitting and limit phrases."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes, built from the Unicode database.
WHITESPACE_CHARS = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE_CHARS) + "]"

# A limit phrase: 'top', 'first' or 'limit' starting a word, optional white space, ASCII digits.
LIMIT_PATTERN = rf"(?i)(?<![\p{{L}}\p{{N}}_])(?:top|first|limit){WHITESPACE_CLASS}*([0-9]+)"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's ``str.strip()`` does."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def split_questions_array(text: Column, separators: str = ",\n") -> Column:
    """The non-empty, trimmed pieces of ``text`` split at every separator character."""
    pattern = "[" + "".join(_escape_class_char(ch) for ch in separators) + "]"
    pieces = F.transform(F.split(text, pattern), strip_whitespace)
    return F.filter(pieces, lambda p: p != "")


def _escape_class_char(ch: str) -> str:
    return f"\\x{{{ord(ch):04x}}}"


def extract_limit(question: Column) -> Column:
    """The number after the leftmost limit phrase ('top 10', 'first3', 'LIMIT 20'), or null.

    The word must start the text or follow a character that is not a letter,
    digit or underscore, so 'laptop 15' gives no limit; '-2' is not a number.
    """
    digits = F.regexp_extract(question, LIMIT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))
