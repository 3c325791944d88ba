"""Incremental jobs on Structured Streaming.

Arriving records are landed micro-batch by micro-batch into a change log
(``<log>/batch=<id>``).  Each micro-batch overwrites only its own batch folder,
and the stream's checkpoint records which input files were consumed, so a job
stopped at any point resumes without loss and without writing a batch twice.
The latest state is resolved when read (greatest loaded_at, then seq), so a
late record with an older loaded_at never replaces a newer one.
"""
