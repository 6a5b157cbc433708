"""urbanpulse: city-operations analytics on Apache Spark.

The package turns raw municipal feeds (traffic, air quality, weather, water,
electricity, emergency dispatch and sensor telemetry) into a validated star
warehouse, reporting views, analyses, dashboard cards, business measures,
demand forecasts and sensor anomaly logs. Every operator is a plain
DataFrame-in, DataFrame-out function so Catalyst can prune, push down and
plan the whole query; ``urbanpulse.jobs`` wires the operators to feed
folders.
"""

__version__ = "0.1.0"
