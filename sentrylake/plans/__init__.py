"""Runnable jobs.

Each public function here takes ``(spark, data_dir)``, reads the tables under
``data_dir`` (``{data_dir}/{table}.parquet``), runs one job over the whole of
them and returns its result as a DataFrame.  Jobs that also write (incident
lists, outboxes, graph tables) write below the session's shared checkpoint
folder.
"""
