"""Incremental jobs on Structured Streaming.

State lives in the target layers, not in streaming state stores: every
micro-batch anti-joins against what is already stored, and writes its output
to a folder named after the micro-batch id with overwrite semantics.  A
retried micro-batch therefore rewrites the same folder with the same rows,
and the stream checkpoint makes a restart resume after the last committed
micro-batch, so input is neither repeated nor skipped.
"""
