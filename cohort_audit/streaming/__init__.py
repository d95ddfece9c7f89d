"""Structured Streaming jobs. Each takes streaming DataFrames and a ``StreamTarget`` and returns the started query.

No job sets a watermark, because events must be processed and duplicates dropped no matter how late they
arrive. State therefore grows with the number of distinct IDs. It is stored in RocksDB on the executors'
local disks and recovered from the checkpoint when an executor is lost.
"""
