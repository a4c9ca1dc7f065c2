"""Structured Streaming jobs.

Window counts are sums: each micro-batch is counted on its own and written to a
folder per batch id, overwritten when a batch is retried, and reading adds the
batches up (:class:`~logweave.streaming.runner.WindowSums`).  Results don't
depend on how rows are spread over batches, and can be read while a job runs.
Running totals are a stateful aggregation whose updated rows go to a
:class:`~logweave.streaming.runner.Changelog`; the current total is the latest
row per key.
"""
