"""fleetscope: rental-fleet analytics on Spark.

Typed loads and checks of the eight fleet tables, analytic views of
rentals, vehicles, customers and fleet health, a labelled semantic view,
business questions, telemetry streams and models, all as DataFrame jobs.
"""

__version__ = "0.1.0"
