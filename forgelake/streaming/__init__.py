"""Incremental and streaming loads: the batch-partitioned store, archive and page streams, daily counts."""
