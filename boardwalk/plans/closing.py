"""Closing job: mark stored jobs that their company's board no longer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import listings
from .store import TableStore


def run_closing(store: TableStore, payloads: DataFrame, run_id: str) -> DataFrame:
    """Write the state of every stored job to the ``job_states`` table; the jobs table stays as it is.

    What each fetch listed is kept in ``listings``, under the run's id, so the
    responses are parsed once and later runs need only read newly landed ones.
    """
    store.append("listings", listings.listed_postings(payloads), run_id)
    found = listings.job_states(store.read("listings").distinct(), store.read("companies"), store.read("jobs"))
    store.snapshot("job_states", found)
    return store.read("job_states")
