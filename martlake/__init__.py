"""martlake: a Spark-native retail data warehouse.

It generates reproducible retail tables at any scale, checks them against
their declared constraints, loads them all or nothing, builds a star schema of
four dimensions and four facts, and answers sales, inventory, shipment and web
activity questions over it, in batch and as streams.
"""

__version__ = "0.1.0"
