"""Structured Streaming versions of the loads: the feed arrives as files and
the stored tables are kept current batch by batch, exactly once."""
