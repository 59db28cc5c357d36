"""marginlens: which subscription customers make or lose money, as Spark jobs.

Subpackages:

- ``sources``: reading the billing inputs (Parquet, header CSV) and the table store.
- ``functions``: exact-decimal column helpers and scan filters.
- ``operators``: DataFrame → DataFrame building blocks (fact, reports, checks, models).
- ``plans``: jobs over a folder of inputs, and the load / refresh / merge pipelines.
- ``streaming``: Structured Streaming jobs that keep revenue and the fact current.
"""

__version__ = "0.1.0"
