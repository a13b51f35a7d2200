"""Structured Streaming jobs.

Each job processes all available files and returns its stored result. Rerun it with the same ``out_dir``
to resume from its checkpoint, or pass a trigger interval as ``every`` (such as "1 minute") to keep it running.
No job sets a watermark, so duplicates are detected and late rows are counted no matter how late they arrive.
"""
