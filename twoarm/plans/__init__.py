"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)``.

The queries run the library against the standard tables and settings. Those that persist or export
data also accept a ``work_dir``, from which later calls resume. It defaults to a scratch directory
that lasts for the lifetime of the application.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used as a test reference.
"""
