"""Structured Streaming jobs that keep stored tables up to date.

No job uses a watermark: late data always counts toward its event date. Each job stores its tables
and its own checkpoint in a target directory, which several jobs may share. Every table records the
micro-batches applied to it and their lineage, so a restarted job neither loses nor duplicates
rows, and a job whose checkpoint has been lost fails with an error.
"""
