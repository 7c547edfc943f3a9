"""Warehouse and workforce analytics on Spark.

The library turns five event logs (order changes, item moves, item states,
work operations and turnstile passes) and four dictionaries into reports:
the current fulfilment stage of every live marketplace order position, the
employees whose shift has been open 15 to 22 hours, and the building blocks
and side analyses around them.

Every public function maps DataFrames to a DataFrame and stays lazy; jobs
(`*_job`) read the tables from a folder, run one query and, where the report
is a table, publish it through a sink.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
