"""ledgerlens: Spark jobs for exploring retail orders and patient screening tables,
training models on them and monitoring those models on message streams.

Every operator is a function from DataFrame to DataFrame (or a small result
DataFrame), built from Spark SQL expressions so Catalyst can prune, push down
and plan it. Subpackages:

- ``sources``: table, CSV, JSON and topic readers and writers.
- ``functions``: column expressions (text to numbers, day-first dates, names).
- ``operators``: table operators (cleaning, reports, quantiles, correlation,
  ordering, sampling, evaluation).
- ``models``: MLlib feature encoding, random forest and boosted-tree jobs.
- ``streaming``: Structured Streaming stages for the order feed.
- ``plans``: end-to-end jobs that read a folder of tables and return results.
"""

__version__ = "0.1.0"
