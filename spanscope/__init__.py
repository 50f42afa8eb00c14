"""spanscope: trace analytics on Apache Spark.

Computes activity timelines, component communication graphs and per-function
breakdowns from OpenTelemetry spans, scoped by tenant ("landscape"), code
revision and time range. Every job is a lazy DataFrame built from Spark SQL,
DataFrame and Structured Streaming operations; importing the package creates
no Spark session.
"""

__version__ = "0.1.0"
