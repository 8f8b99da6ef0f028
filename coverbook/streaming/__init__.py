"""Streaming jobs that update output tables incrementally as files arrive in the landing tables.

They are called like the batch jobs. When restarted with the same ``out_dir``, a job resumes from
its checkpoint without losing or duplicating rows.

Filings can arrive months late and must still be counted, so no stream uses a watermark. Streaming
state could therefore never be evicted, so row-level state is stored in partitioned tables instead,
and each micro-batch reads only the partitions it needs. Only the alerts job uses streaming state,
which holds six lines per filing.
"""
