"""Structured Streaming jobs that incrementally update tables as files arrive.

Requests can arrive years late, so no watermark could finalize a day and Spark's state store would
grow without bound. These jobs keep their state in warehouse tables instead. Each micro-batch is
aggregated and merged into the affected partitions, and its batch ID is committed with the data,
which makes replays idempotent.
"""
