"""keyedflow: keyed batch and stream analytics on Spark DataFrames.

Operators are plain functions from DataFrame to DataFrame (``operators``), fed by readers of files, tables and
watched folders (``sources``) and written by the sinks in ``sinks``. ``plans`` holds the ready-made jobs over the
sensor, profit, text, people, employee and seed feeds, and ``streaming`` their Structured Streaming forms.
"""

__version__ = "0.1.0"
