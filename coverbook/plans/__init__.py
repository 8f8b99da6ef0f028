"""Business logic, expressed as DataFrame transformations.

Plans are independent of sources and sinks, which are handled by :mod:`coverbook.jobs`. They
aggregate each large table to one row per insurer, or per insurer and period, before joining,
so large insurers do not skew the shuffle.
"""
