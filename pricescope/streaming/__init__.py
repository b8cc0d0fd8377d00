"""Structured Streaming jobs: live roll-ups and incremental feed loads.

Every job writes through ``foreachBatch`` into a folder keyed by micro-batch
id, overwriting that batch's folder, so a batch replayed after a failure
replaces its own earlier output instead of adding to it.  Together with the
query checkpoint this gives exactly-once results across stops and restarts.
"""
