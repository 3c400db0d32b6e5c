"""crashlens: road-collision analytics on Apache Spark.

The library reads the six extracts of a crash records system (vehicles,
primary persons, charges, property damage, licence endorsements and licence
restrictions), keeps their current record versions, and answers analytical
questions about them as lazy Spark DataFrames.

Packages:

* ``crashlens.sources``   -- reading extracts by name, sinks, shared storage.
* ``crashlens.functions`` -- label rules and scalar column expressions.
* ``crashlens.operators`` -- reusable table operators (counting, ranking,
  crash-level joins, record versions, sketches, graph components, models).
* ``crashlens.plans``     -- the analyses and jobs built from those operators.
* ``crashlens.streaming`` -- Structured Streaming versions of the ingest,
  versioning, alerting and monitoring jobs.
"""

__version__ = "0.1.0"
