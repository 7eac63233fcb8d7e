"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Arbitrarily late data is accepted, so state never expires, but a micro-batch does not scan the full history. State
looked up by time, such as previously seen lines, is stored in Parquet, and a batch reads only the dates it touches.
State looked up by key, such as IDs and stock histories, is kept in Spark's state store, and a batch loads only its
own keys.
"""
