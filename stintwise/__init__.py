"""stintwise: Spark jobs that take raw motor-racing archives and telemetry to pit-strategy analytics.

The package is a set of DataFrame -> DataFrame operators (``operators``), column expressions
(``functions``), readers and writers (``sources``), end-to-end jobs over a folder of tables
(``plans``) and incremental delivery handling (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
