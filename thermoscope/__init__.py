"""thermoscope: climate indicators from gridded daily temperatures, on Spark.

The package turns raw temperature deliveries (a fine daily grid, a coarse map
product, region masks, a city gazetteer and monthly national series) into the
indicators a local-climate dashboard shows: city and regional series, annual,
monthly and seasonal means, anomalies against a baseline, hot and frost day
counts, records, warming trends and comparisons between cities and countries.

Every operator is a lazy ``DataFrame -> DataFrame`` function keyed by entity
(city label, region or country), so one Spark plan serves every city at once.

Layout:

- ``sources``    readers and ingest jobs that conform raw tables
- ``functions``  column expressions shared by operators (dates, text, units)
- ``operators``  the indicators themselves
- ``plans``      end-to-end jobs over a folder of input tables
- ``streaming``  Structured Streaming maintenance of the daily grid
"""

__version__ = "0.1.0"
