"""Résumé matching on made-up keyword lists, against a comparison of all pairs."""

import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from boardwalk.plans.matching import run_matching
from boardwalk.plans.store import TableStore

from .helpers import rows_key


def _lists(spark, lists, name):
    return spark.createDataFrame([(i, kws) for i, kws in lists.items() if kws], f"{name} long, kws array<string>")


def _made_up(draw, count):
    """Lists of 1 to 20 keywords, a few of which nearly every list has."""
    common, rare = [f"team{i}" for i in range(4)], [f"skill{i}" for i in range(60)]
    return {i: list(dict.fromkeys([*draw.sample(common, draw.randint(0, 4)), *draw.sample(rare, draw.randint(0, 16))])) for i in range(count)}


@pytest.mark.parametrize("rounds", [(0.5, 0.25, 0.1, 0.0), (0.0,), (0.9, 0.0)])
def test_best_matches_equal_a_comparison_of_all_pairs(spark, rounds):
    draw = random.Random(7)
    jobs, resumes = _made_up(draw, 150), _made_up(draw, 60)
    want = []
    for resume, have in resumes.items():
        matches = [(-len(set(kws) & set(have)) / len(kws), job) for job, kws in jobs.items() if set(kws) & set(have)]
        want += [(resume, job, -m) for m, job in sorted(matches)[:5]]
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    found = run_matching(store, _lists(spark, jobs, "job_id"), _lists(spark, resumes, "resume_id"), 5, rounds)
    assert rows_key(found.select("resume_id", "job_id", "match").collect()) == rows_key(want)
