"""Structured Streaming jobs for incoming sales and files.

Each job takes a streaming DataFrame and a directory for its outputs and
checkpoint, and returns the writer so that the caller can set the trigger and
start the query. Restarting with the same directory resumes from the checkpoint
without losing or duplicating rows. Sales can arrive years late and must still be
processed, so no job sets a watermark.
"""
