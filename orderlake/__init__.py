"""Payment-order analytics on Spark.

The package turns landed payment-order documents (the bronze layer) into a flat
typed silver table, rolls silver up into gold summaries, checks data quality
across the layers and publishes results to Parquet or a JDBC database.

Subpackages:

- ``functions``: column expressions (ISO-8601 instants, exact money, names, rounding).
- ``sources``: table readers, the JSON bronze lake, the order generator and the API fetch.
- ``operators``: DataFrame -> DataFrame transforms (silver, gold, reporting, checks).
- ``plans``: jobs that write layers and tie the stages into the daily run.
- ``streaming``: incremental silver, streaming daily revenue and the latest-order merge.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
