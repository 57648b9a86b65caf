"""Ready-made jobs over a folder of landed tables: reports, loads, partitions, streams.

Every job is a function ``(spark, folder) -> DataFrame``: it reads the loader's tables
(``feed_lines``, ``csv_lines``, ``load_configs``, ``load_commits``, ``account_snapshot``)
from ``folder`` and returns the job's result. Jobs that load data write real tables under
the session's shared work folder and return what they wrote, read back.
"""
