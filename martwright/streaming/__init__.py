"""Streaming jobs that update tables incrementally as files arrive.

Late data is never dropped, so no job uses a watermark. Per-key state is held in Spark's state
store, or in a journal from which each micro-batch reads only the affected days. Large outputs are
change logs: each micro-batch appends its changed rows, and readers see the latest row per key.
"""
