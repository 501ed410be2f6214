"""Structured Streaming jobs that update results incrementally as event files arrive.

Events can arrive days late and must not be dropped, so no job uses a watermark. State bounded by
the number of dates and the vocabulary size is kept in Spark's state store. State that grows with
the data, such as previously seen keys, is kept in date-partitioned tables, where each micro-batch
rewrites only the affected partitions.
"""
