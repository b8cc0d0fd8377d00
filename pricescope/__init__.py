"""pricescope: retail price and demand analytics on Apache Spark.

The package turns raw order lines and scraped competitor price quotes into
daily product tables, compares own prices with competitors' and with other
products', summarises seasonality and price distributions, builds demand
features and fits linear and gradient-boosted demand models.  Every
operator is a function from DataFrames to a DataFrame, so whole jobs stay
one lazy Spark plan until a sink or an action runs them.

Subpackages:

* ``functions`` - column expressions (date-text rule, calendar columns,
  row-wise statistics).
* ``sources`` - typed readers for the order and quote tables, raw CSV feed
  parsing, CSV and JDBC sinks.
* ``operators`` - daily roll-ups, competitor prices, features, statistics
  and models.
* ``plans`` - whole jobs that read a folder of tables and run operators.
* ``streaming`` - Structured Streaming versions of the roll-ups and the
  feed ingest.
"""

COMPETITORS = ["C1", "C2", "C3", "C4", "C5", "C6"]
"""Competitor columns of the wide price tables, always all present."""

CATALOGUE = ["P1", "P2", "P3", "P4", "P5", "P6", "P7", "P8", "P9"]
"""The core product list modelled one product at a time by default."""
