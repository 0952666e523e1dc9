"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. When restarted
with the same output and checkpoint (``progress_folder``) locations, it resumes without double
counting. ``interval`` is the trigger interval; None processes all available data and then stops.
"""
