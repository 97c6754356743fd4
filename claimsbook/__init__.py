"""Claims-expense analytics for health-plan operators on Spark.

Reads quarterly accounting ledgers, operator registries and published
expense files as they land, cleans and consolidates them into typed tables,
and answers ranking, regional, above-average and lookup queries.
"""

__version__ = "0.1.0"
