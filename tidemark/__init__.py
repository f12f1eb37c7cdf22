"""tidemark: contributor growth accounting over a live event stream, on Spark.

The library turns one repository's public activity into two kinds of answers:

* growth accounting: every contributor in every calendar month is new,
  retained, resurrected or churned, summarised per month with the Quick Ratio;
* live activity: events and distinct actors per 10-minute event-time window.

Everything is a DataFrame transform (``operators``, ``functions``), with I/O
at the edges (``sources``), long-running jobs in ``streaming`` and
whole jobs that read a folder of tables in ``plans``.
"""

__version__ = "0.1.0"
