"""brook: word-frequency, JSON-event and stream-transport jobs on Apache Spark.

Subpackages:

* ``functions``: column expressions (text splitting, UTF-8, JSON events, time buckets).
* ``sources``: text, socket, broker and landed-file inputs.
* ``operators``: DataFrame-to-DataFrame transforms (words, events, lag, windows, records).
* ``streaming``: running queries, sinks and idempotent table updates.
* ``plans``: ready jobs that read a folder of tables and return a DataFrame.
"""
