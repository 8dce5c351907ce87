"""Structured Streaming jobs over the live feeds.

Each ``start_*`` function takes input streams and a folder for its checkpoint and output.
Restarting with the same folder resumes from the checkpoint. No job sets a watermark, so late or
duplicate records are handled correctly no matter how late they arrive.
"""
