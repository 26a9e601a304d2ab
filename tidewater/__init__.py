"""tidewater: batch and streaming data jobs expressed on Spark's DataFrame API.

Sub-packages:

- ``sources``    reading raw tables, CSV/JSON/text feeds and bulk loads
- ``functions``  column-level rules (cleansing, parsing, tokenising, UDFs)
- ``operators``  DataFrame -> DataFrame building blocks (joins, windows,
                 graph search, similarity, sketches, upserts)
- ``plans``      the jobs themselves: each takes a SparkSession and the folder
                 holding the input tables and returns a DataFrame
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
