"""Structured Streaming jobs: continuous validation, loading, cleaning and counting.

Every job keeps its progress in a checkpoint folder. Jobs that write through
``foreachBatch`` write each micro-batch to its own ``batch=<id>`` folder in
overwrite mode, so a replayed micro-batch replaces its own output instead of
adding to it.
"""
