"""Text expressions: HTML cleaning, sentence splitting and tokenising.

All are built from ``regexp_replace`` / ``regexp_extract_all`` so they run
inside whole-stage code generation, with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A one-line tag: '<', then anything but '>' or a line feed, then '>'.
TAG_PATTERN = r"<[^>\n]*>"
# White space as Python's str.split() sees it: ASCII controls \t..\r,
# U+001C..U+001F, U+0085 and every Unicode space separator.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
# Script and style blocks of a rendered page, tag names in any case,
# spanning lines.
SCRIPT_STYLE_PATTERN = r"(?is)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>"
# A sentence ends after '.', '!' or '?' followed by a space.
SENTENCE_END_PATTERN = r"([.!?]) "
# A token is one of ( ) ? ! . , alone, or the longest run of non-space
# characters starting elsewhere whose last character is not one of them.
TOKEN_PATTERN = r"[()?!.,]|[^ ()?!.,](?:[^ ]*[^ ()?!.,])?"


def clean_html(col: Column) -> Column:
    """Strip one-line tags and collapse white space; null or empty gives ''."""
    stripped = F.regexp_replace(col, TAG_PATTERN, " ")
    collapsed = F.regexp_replace(stripped, WHITESPACE_PATTERN, " ")
    return F.when(col.isNull() | (col == F.lit("")), F.lit("")).otherwise(F.trim(collapsed))


def page_text(html: Column) -> Column:
    """Visible text of a rendered page: drop script/style blocks, then clean."""
    return clean_html(F.regexp_replace(html, SCRIPT_STYLE_PATTERN, ""))


def sentences(text: Column) -> Column:
    """Array of sentences of a cleaned text; an empty text gives []."""
    marked = F.regexp_replace(text, SENTENCE_END_PATTERN, "$1\n")
    return F.when(text.isNull() | (text == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(marked, "\n")
    )


def tokens(sentence: Column) -> Column:
    """Array of tokens of one sentence."""
    return F.regexp_extract_all(sentence, F.lit(TOKEN_PATTERN), 0)


def contains_any(text: Column, needles) -> Column:
    """True when ``text`` contains any of ``needles`` (an OR of ``contains``)."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | text.contains(needle)
    return cond
