"""tradelens: bilateral trade-in-goods analytics on Spark.

Loads yearly exporter-to-importer product flows into a year-partitioned fact
table, computes exports, imports and balances per country and per product,
attaches readable names, and derives the analyses a trade dashboard needs.
Every step is a DataFrame-to-DataFrame function, so Catalyst plans each job
as a whole.
"""

from tradelens.config import ALLOWED_REVISIONS, DEFAULT_REVISION, RELEASE_SUFFIXES

__all__ = ["ALLOWED_REVISIONS", "DEFAULT_REVISION", "RELEASE_SUFFIXES"]
