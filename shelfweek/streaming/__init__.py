"""Tables maintained incrementally from streams of rows and files.

The streams use no watermarks, because these tables must accept late-arriving rows and corrections
to past weeks. Spark replays the in-progress micro-batch after a restart, so all batch writes
are idempotent.
"""
