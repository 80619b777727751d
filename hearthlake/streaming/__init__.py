"""Structured Streaming jobs that read the feeds' landing directories.

The feeds send duplicates, and some record versions arrive years late, so no job uses a watermark: it
would drop the late rows. State is instead one small row per key, stored on disk by RocksDB. Every job can
be stopped and restarted at any time; results don't depend on batch boundaries or arrival order.
"""
