"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

They connect operators, jobs and streams to the tables in ``earshot.sources.tables``. Queries write
only to new scratch directories; the source tables are never modified.
"""
