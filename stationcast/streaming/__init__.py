"""Streams that incrementally update stored tables as files arrive.

Weather feeds revise readings days or years later, so no watermark can safely finalize a window.
The streams therefore keep their state in Parquet tables instead of executor memory. Each micro-batch
merges its rows into the stored inputs, recomputes only the affected results, and upserts them.
Every step is idempotent, so replaying a batch after a restart is safe.
"""
