"""Structured Streaming forms of ingest, counting, graph load, policy scan and detection.

Every job reads a growing folder with a file-stream source and does its work
in ``foreachBatch``.  Each micro-batch writes only what is not stored yet, as
a new committed part (nothing is overwritten or deleted), so a batch replayed
after a failure adds nothing twice: results do not depend on batching or
restarts.
"""
