"""boardwalk: job-posting analytics on Spark.

Discovers company job boards from captured search results, loads postings
landed from five applicant-tracking platforms into one schema without
duplicates, extracts keywords from their descriptions and scores each job,
alone and against résumés. Every step is a DataFrame transformation built
from Spark's own functions; fetching and scheduling stay outside.
"""

__all__ = ["config"]
