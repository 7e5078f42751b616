"""fleetgauge: trip and fleet analytics as Spark DataFrame jobs.

The library turns raw vehicle-trip records and their reference data (weather
archive responses, public-holiday responses, community areas, saved web pages)
into a cleaned silver layer, a trusted gold layer of facts, marts and
utilisation reports, data-quality checks, raw-data profiles, a daily demand
forecast, and a catalogue of research evidence mined from fetched pages.

Every operator takes and returns a ``pyspark.sql.DataFrame``; nothing is
collected to the driver.  The modules of ``fleetgauge.plans`` wire the operators to the
input tables of a source folder, one function per published table or report.
"""

__version__ = "0.1.0"
