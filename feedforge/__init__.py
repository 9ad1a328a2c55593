"""feedforge: card-transaction feeds landed, unified and audited on Spark.

Three JSON envelope shapes (graph, document, key-value) arrive on broker
topics, are landed raw in Parquet, then curated into one five-column history
table with corrupt rows quarantined.  Every step is a lazy
``DataFrame -> DataFrame`` function that runs the same in batch and in
Structured Streaming; the jobs in :mod:`feedforge.plans` compose them over
stored tables.
"""

from feedforge.session import prepare_session, work_dir

__all__ = ["prepare_session", "work_dir"]
