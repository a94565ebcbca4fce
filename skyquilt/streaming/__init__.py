"""Structured Streaming jobs over incoming files and requests.

By default a job processes all available data, stops and returns its table; a rerun with the same ``out_dir``
processes only new data. With a trigger interval in ``every``, such as '1 minute', it keeps running. Files may be
redelivered arbitrarily late, so no job sets a watermark, and state grows with the number of distinct files or requests.
"""
