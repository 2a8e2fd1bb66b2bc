"""Remove repeated byte strings: a suffix sort that stops at the length threshold.

Only the first ``length`` bytes of each suffix decide whether the string there
occurs again, so suffixes are sorted by radix passes, most significant digit
first, and never beyond that depth. Equal groups after the last digit are
exactly the repeated strings. The digit of the first pass is the suffix's
anchor (see ``windows``), which lets neighbouring suffixes travel as one row.
Groups of one are finished and drop out. Small groups are finished in one
task. Groups too large for that go through one more pass over the whole
``length`` bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from boardwalk.llm.windows import repeated_windows, without_covered


def remove_repeated_strings(docs: DataFrame, length: int = 200, digit: int = 40, group_limit: int = 10_000) -> DataFrame:
    """Cut every byte that is part of a ``length``-byte string which starts twice or more in the corpus.

    Texts count as UTF-8 bytes, null as empty; strings do not cross documents
    and may overlap. All copies go, the first too. Returns, for each row,
    ``doc_id``, ``units`` (bytes), ``removed``, ``cuts`` (removed runs as
    [lo, hi)) and ``kept`` (the bytes left, which need not be valid UTF-8). A
    repeated row is a document of its own, so its text counts as repeated.
    """
    if not 1 <= digit <= length:
        raise ValueError("digit must lie between 1 and length")
    covered = repeated_windows(docs, length, digit, words=False, earlier=False, group_limit=group_limit)
    return without_covered(docs, covered, words=False)
