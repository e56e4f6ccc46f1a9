"""Structured Streaming versions of the incremental jobs.

Each job reads a raw table as a file stream and keeps its running state in the
streaming state store (watermarked aggregations).  What a micro-batch changes is
appended to the table it keeps current, in such a way that a batch replayed after
a failure changes nothing.  Checkpoints live under the job's folder in the shared
checkpoint location, so a restarted job resumes without loss or repeats.
"""
