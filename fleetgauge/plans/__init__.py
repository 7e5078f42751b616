"""Jobs: operators composed over the input tables of a source folder.

Every job is a function ``(spark, source_dir) -> DataFrame`` that reads the
inputs it needs under their declared schemas and returns the lazily planned
result; ``fleetgauge.plans.warehouse`` runs them in layer order, applies the
quality gate and publishes the tables.
"""
