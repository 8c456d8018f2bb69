"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output directory and returns the
running query. The directory holds the job's tables and its checkpoint, so a restarted job resumes
without losing or duplicating rows. No job uses a watermark, so late data is always processed.

Each ``stream_*`` function runs one of these jobs on a data directory until all available input is
processed, and returns its main output table.
"""
