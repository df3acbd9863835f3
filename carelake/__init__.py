"""carelake: healthcare ingestion, de-identification and reporting on Spark.

The package is a set of DataFrame-to-DataFrame functions grouped by layer:

* ``sources``    - typed readers for the landed source tables and the FHIR search API.
* ``functions``  - column expressions (whitespace, HMAC tokens, masking rules, JSON, dates, HL7).
* ``operators``  - reusable table operators (bundles, staging, masking, merges, checks, sketches).
* ``plans``      - whole jobs that read a source folder and write the lake zones.
* ``streaming``  - Structured Streaming jobs over the observation topic.
"""

__version__ = "0.1.0"
