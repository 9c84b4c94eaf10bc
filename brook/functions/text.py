"""Column expressions for raw text: decoding, line splitting and word splitting.

Every function here returns a ``Column`` built from Spark's built-in
expressions, so it runs inside whole-stage code generation and works the
same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators of text files: CR LF counts once, a lone CR or LF each count.
LINE_BREAK = "\r\n|\r|\n"
# One terminator at the very end of a file, which adds no line.
FINAL_LINE_BREAK = "(?:\r\n|\r|\n)\\z"
# Runs of characters with the Unicode White_Space property.
UNICODE_SPACE_RUN = "[\\p{IsWhite_Space}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(raw: Column | str) -> Column:
    """Bytes read as UTF-8; invalid sequences become U+FFFD and null stays null."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def split_words(text: Column | str, separator: str = " ") -> Column:
    """Split a line at every single separator, keeping empty tokens.

    Tokens stay raw: case, punctuation, tabs and other spaces are kept. An
    empty line gives one empty token and a null line gives null (no tokens).
    """
    return F.split(_col(text), separator, -1)


def word_count(text: Column | str) -> Column:
    """Number of tokens ``split_words`` gives for a line: its spaces plus one."""
    t = _col(text)
    return F.when(t.isNotNull(), F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + 1)


def file_lines(content: Column | str) -> Column:
    """Split a whole file into its lines.

    Lines end at LF, CR LF or a lone CR. A final terminator adds no line and an
    empty file has no lines, so the array length equals the number of
    terminators plus one when the last line is unterminated.
    """
    c = _col(content)
    body = F.regexp_replace(c, FINAL_LINE_BREAK, "")
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK, -1))


def line_count(content: Column | str) -> Column:
    """Number of lines of a whole file, by the rule of ``file_lines``, without splitting it."""
    c = _col(content)
    breaks = F.regexp_count(c, F.lit(LINE_BREAK))
    open_tail = (c != "") & ~c.rlike(FINAL_LINE_BREAK)
    return breaks + F.when(open_tail, 1).otherwise(0)


def base_name(path: Column | str) -> Column:
    """Last component of a slash-separated path."""
    return F.regexp_extract(_col(path), "[^/]*$", 0)


def is_visible_file(path: Column | str) -> Column:
    """False for names starting with '.' or '_': uploads in progress and metadata files."""
    return ~base_name(path).rlike("^[._]")


def unicode_words(text: Column | str) -> Column:
    """Split a line at runs of Unicode white space, dropping the empty ends."""
    t = F.regexp_replace(F.regexp_replace(_col(text), "^" + UNICODE_SPACE_RUN, ""), UNICODE_SPACE_RUN + "$", "")
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, UNICODE_SPACE_RUN, -1))


def strip_non_alnum(word: Column | str) -> Column:
    """Remove leading and trailing characters that are neither letters nor digits."""
    return F.regexp_replace(_col(word), "^[^\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+$", "")
