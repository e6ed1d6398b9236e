"""Structured Streaming jobs that update tables incrementally.

Each ``*_writer`` function takes a streaming DataFrame and returns a writer with its sink and
checkpoint configured; the caller sets the trigger and starts it. The ``stream_*`` jobs are designed
to run on a schedule: each call with the same ``out_dir`` processes the input files added since the
previous run. Results never depend on arrival order, batch sizes or restarts, and late data is never
dropped.
"""
