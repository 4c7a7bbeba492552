"""staymart: short-stay lodging analytics on Spark.

The package cleans raw listing snapshots, nightly calendars and amenity change
logs, works out which amenities were in force on each night, and builds a daily
fact table plus reports on top of it. Everything is expressed with Spark's
DataFrame API so that Catalyst plans the work and the cluster runs it.

Layout:

* ``sources``   readers with declared schemas, and table sinks
* ``functions`` column expressions that parse and compare values
* ``operators`` reusable table operators (dedupe, validity spans, islands, checks)
* ``plans``     the models, reports and checks composed from the operators
* ``streaming`` Structured Streaming jobs that keep the models current
* ``jobs``      one callable per named job, taking ``(spark, source_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
