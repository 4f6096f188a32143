"""Structured Streaming jobs that process files as they arrive.

Late data is never dropped, so there are no watermarks, and state is persisted in tables rather than
in executor memory. Each micro-batch publishes one version, tagged with its batch ID. Writes are
idempotent: if Spark replays a batch after a restart, the existing tag makes it a no-op.

Every job takes ``interval``: a trigger interval such as ``"1 minute"`` to keep running, or None to
process the available data and stop.
"""
