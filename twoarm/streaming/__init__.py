"""Streaming jobs that incrementally update stored results from the live logs.

Rows can arrive days late, so no job sets a watermark. Results are based on event time and are
independent of arrival order, batch boundaries and restarts. The trade-off is that state grows with
the number of users in a test. On a cluster, use the RocksDB state store (see the README).
"""
