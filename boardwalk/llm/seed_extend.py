"""Remove passages that an earlier document already holds, by seed and extend.

Seeds are winnowed: of each passage of ``length`` words, the run of ``seed``
words with the smallest hash is its anchor. Documents meet on equal anchors,
through the anchor's own group and not as pairs. Matches are extended to both
sides of the anchor as far as passages around it agree (see ``windows``), and
what is left after joining touching matches are the maximal repeats of at
least ``length`` words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from boardwalk.llm.windows import repeated_windows, without_covered


def remove_repeated_passages(docs: DataFrame, length: int = 50, seed: int = 12, group_limit: int = 10_000) -> DataFrame:
    """Cut every word covered by ``length`` consecutive words that also start in a document with a smaller id.

    Words are runs between ASCII white space, compared exactly; null is an
    empty text. The first document keeps its passage. Rows with equal ids are
    not earlier than one another; rows without id come last. Returns, for
    each row, ``doc_id``, ``units`` (words), ``removed``, ``cuts`` (removed
    runs as [lo, hi)) and ``kept`` (the words left, joined by one space).
    """
    if not 1 <= seed <= length:
        raise ValueError("seed must lie between 1 and length")
    covered = repeated_windows(docs, length, seed, words=True, earlier=True, group_limit=group_limit)
    return without_covered(docs, covered, words=True)
