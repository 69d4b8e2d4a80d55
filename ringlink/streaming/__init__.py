"""Streaming jobs that update a table incrementally as rows arrive.

Rows can arrive weeks late and must not be dropped, so a watermark could never evict Spark's built-in operator state.
These jobs store their state in tables and use ``foreachBatch`` instead. This also preserves adaptive skew join
handling, which is unavailable in stateful streaming queries.
"""
