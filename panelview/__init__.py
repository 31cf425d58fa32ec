"""Television-audience panel data on Spark.

Load the daily panel, viewing statements, class lookups and channel
registries from their monthly feeds, reconcile their layouts, and join them
into enriched viewings and audience measures, all as DataFrame plans.
"""

__version__ = "0.1.0"
