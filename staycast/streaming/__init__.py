"""Streaming jobs. Each processes new input files incrementally and returns its full output table.

Progress is checkpointed in ``output_dir``, so rerunning a job with the same directory resumes where it stopped.
There are no watermarks: late data is never dropped, and results do not depend on arrival order or
batch size.
"""
