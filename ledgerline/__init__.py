"""ledgerline: a sales-ledger analytics engine on Apache Spark.

The package loads CSV drops into typed ledger tables, validates keys and
business rules, reports on sales, maintains order totals, customer spend and
stock, and keeps them current from batch or streaming order lines. Every job is
expressed with the DataFrame / Spark SQL / Structured Streaming APIs so that
Catalyst and AQE plan it for the cluster it runs on.
"""

__version__ = "0.1.0"
