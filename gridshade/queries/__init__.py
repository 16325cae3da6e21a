"""Predefined queries over a directory of source tables. Each takes `(spark, data_dir)`.

Queries run the library's jobs end to end on a snapshot of the sources, write only to the run's
scratch directory, and return a DataFrame. Date-dependent queries also take a `clock`.
"""
