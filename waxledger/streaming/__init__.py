"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each ``start_*`` function returns a running query. Late, duplicate and out-of-order rows do not
affect the result, so no job sets a watermark. Each job has a matching ``stream_*`` function that
replays a table directory into a scratch warehouse and returns the final result.
"""
