"""Job entry points. Every job is called as ``job(spark, data_dir)`` and returns its main result.

``data_dir`` contains the landed tables. Jobs that write tables or publish reports also take
``out_dir``; see :class:`coverbook.sinks.workspace.Workspace` for its layout.
"""
