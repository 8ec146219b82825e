"""Structured Streaming jobs: live scoring, hourly windows, keyed upserts, CSV ingestion.

Each job reads files landing in a folder, handles every micro-batch with
``foreachBatch``, and writes its tables partitioned by batch id with dynamic
partition overwrite: a micro-batch replayed after a failure overwrites its
own output, and the source checkpoint makes every file count once.
"""
