"""dispersa: class-frequency and point-dispersion analytics on Spark DataFrames.

The package counts classes and partition skew in labeled records, computes
pairwise and nearest-center distances over ``array<double>`` vector columns,
finds the diameter of a point set exactly or approximately, and selects
well-spread rows with farthest-first traversal, block coresets and greedy
matching.  Every operator takes and returns DataFrames; the heavy work runs as
Spark aggregations, joins and shuffles.

Sub-packages:

- ``dispersa.sources``    text-line parsing, validation, quarantine, ingestion
- ``dispersa.functions``  column expressions (distances, parsers, checks)
- ``dispersa.operators``  counting, distance, diameter and selection operators
- ``dispersa.plans``      end-to-end jobs over a folder of tables
- ``dispersa.streaming``  Structured Streaming versions of the counting and
                          distance jobs
"""

__version__ = "0.1.0"
