"""Matching job: the best jobs for each résumé, without a row for every résumé and job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import matching
from .store import TableStore

# The least match that each round of the search looks for.
ROUNDS = (0.5, 0.25, 0.1, 0.0)


def store_keyword_lists(store: TableStore, job_keywords: DataFrame, resume_keywords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the keyword lists of jobs and résumés as tables, so that no later step extracts them again."""
    store.snapshot("job_keyword_lists", matching.keyword_lists(job_keywords, "job_id"))
    store.snapshot("resume_keyword_lists", matching.keyword_lists(resume_keywords, "resume_id"))
    return store.read("job_keyword_lists"), store.read("resume_keyword_lists")


def run_matching(store: TableStore, job_lists: DataFrame, resume_lists: DataFrame, k: int = 10, rounds: tuple[float, ...] = ROUNDS) -> DataFrame:
    """Write the ``k`` best matches above 0 of each résumé to the ``best_matches`` table: ``resume_id``, ``job_id``, ``match``.

    Jobs are compared in rounds, those first that share most of their keywords with any résumé at all. Each
    round admits jobs that promise less, down to its limit. What it leaves out matches by less than
    the limit, so a résumé with ``k`` matches from there on is done and takes no part in
    the next round. No job and résumé are compared twice.
    """
    store.snapshot("job_reach", matching.job_reach(job_lists, resume_lists))
    reach, above, waiting = store.read("job_reach"), None, resume_lists
    for limit in rounds:
        admitted = reach.where(F.col("reach") >= limit)
        if above is not None:
            admitted = admitted.where(F.col("reach") < above)
        found = matching.in_parts(admitted, waiting, k)
        if above is not None:
            found = found.unionByName(store.read("best_matches"))
        store.snapshot("best_matches", matching.best_of(found, k))
        done = store.read("best_matches").where(F.col("match") >= limit).groupBy("resume_id").count().where(F.col("count") >= k)
        waiting, above = resume_lists.join(done, "resume_id", "left_anti"), limit
        if waiting.isEmpty():
            break
    return store.read("best_matches")
