"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output directory and returns the running
query. A job restarted with the same directory resumes from its checkpoint. ``trigger`` holds the
arguments for ``DataStreamWriter.trigger``; ``{"availableNow": True}`` processes all available data and stops.
"""
