"""Structured Streaming jobs that keep report tables current as rows arrive.

Each job reads its input table as a file stream, processes every micro-batch
with ``foreachBatch`` and records progress in a checkpoint under the shared
folder, so a stopped job restarts where it left off. Tables are kept with
:class:`larder.streaming.batches.BatchTable`, which makes every batch's write
idempotent: a replayed batch neither repeats nor loses rows.
"""
