"""Structured Streaming jobs over stored responses and pages as they land.

Sources are folders (or a stored table) of Parquet files read with
``readStream``; every job keeps its progress and state in a checkpoint
folder, so a restart resumes without lost or repeated output.
"""
