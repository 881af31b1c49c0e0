"""Sales analytics on a star schema, built on Spark DataFrames.

Reports are pure functions from a :class:`salesmart.sources.Star` (plus
parameters) to a lazy DataFrame. Jobs that store results live in
:mod:`salesmart.sinks` and :mod:`salesmart.mart`; streaming ingestion in
:mod:`salesmart.streaming`.
"""

__version__ = "0.1.0"
