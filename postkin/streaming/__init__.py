"""Structured Streaming jobs.

Each job stores its tables and checkpoint in one folder. Its `writer` returns an unstarted `DataStreamWriter`:
call `start()` on it to run a service, or pass it to `run_available_now` to process the available data and stop.
"""
