"""Streaming jobs that incrementally update a table.

Feeds can deliver duplicates and rows that are weeks late. Late data must not be dropped, so no job
sets a watermark. State is one small RocksDB entry per key, and each micro-batch is written once to
a ``KeyedTable`` under its batch ID. Results are independent of arrival order, batch boundaries and
restarts.

Every ``start_*`` function accepts a trigger interval, such as ``"1 minute"``, to keep running.
Without one, it processes the available data and stops. Each stream needs its own output folder.
"""
