"""clicktally: ad-click blacklisting, word counting and table loading on Spark.

Every job is a plain ``DataFrame -> DataFrame`` composition of Spark SQL
operators. Sources and sinks sit at the edges (``clicktally.sources``), the
column expressions shared by many jobs live in ``clicktally.functions``, the
table operators in ``clicktally.operators``, the long-running stream jobs in
``clicktally.streaming`` and the end-to-end jobs over a folder of tables in
``clicktally.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
