"""Structured Streaming jobs that keep a store's tables up to date.

Late data is never dropped, so there are no watermarks, and job state is kept in partitioned tables rather than in
operator state. Each micro-batch publishes its output and its state in one commit. Replaying a batch after a failure is
therefore idempotent, and results do not depend on micro-batch boundaries.
"""
