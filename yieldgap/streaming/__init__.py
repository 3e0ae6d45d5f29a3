"""Structured Streaming jobs that keep a store up to date.

Releases, quotes and files may arrive months late and must still be processed, so there are no watermarks. Each job
uses the stored table itself as its state: a batch is first reduced to the rows that could change it, then merged. For
the feeds, the result is independent of ordering, duplicates and batch boundaries.

Every job starts its query as described in :func:`yieldgap.streaming.commit.commit_batches`.
"""
