"""Predefined queries over a folder of source tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Date-dependent queries take a
``run_date``; queries that write tables take an ``output_dir``, which defaults to a scratch folder.

A ``.sql`` file next to a query is an independent reference implementation, written in DuckDB SQL for
the default run date. See :mod:`shelfline.queries.crosscheck`.
"""
