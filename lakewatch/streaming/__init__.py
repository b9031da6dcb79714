"""Structured Streaming jobs over a landing folder of log files.

Every job reads new files with the file source (which records the files
it has taken in its checkpoint), writes through a checkpointed sink, and is
run with ``trigger(availableNow=True)``: it processes what has arrived and
stops.  Running it again after a stop resumes from the checkpoint without
loading a file twice or skipping one.
"""
