"""Structured Streaming jobs that update tables incrementally as rows arrive.

Late data is never dropped, so results do not depend on arrival order, micro-batch boundaries or restarts.
Each job processes the available data, then returns its table; rerun it with the same `out_dir` to resume.
"""
