"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a folder, writes its checkpoint and its
results to that folder, and resumes from the checkpoint on restart. The matching ``read_*``
function returns the current result.
"""
