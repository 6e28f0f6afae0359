"""wattframe: weather-driven electricity demand forecasting on Spark.

The package is a set of DataFrame operators (``wattframe.operators``), table
readers and landing-log logic (``wattframe.sources``), column expressions
(``wattframe.functions``), end-to-end jobs (``wattframe.plans``) and
incremental stream merges (``wattframe.streaming``).  Every operator is a
plain ``DataFrame -> DataFrame`` function keyed by series identity columns,
so one call handles any number of zones and weather sites.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
