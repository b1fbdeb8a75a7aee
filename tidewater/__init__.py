"""tidewater: turn topics of JSON-wrapped XML person records into clean, queryable Parquet zones.

The flow it implements, end to end, on Spark DataFrames, Spark SQL and Structured Streaming:

    person rows -> XML document -> JSON envelope -> topic
    topic -> decode -> parse -> flatten -> cast -> validate -> trim -> RAW zone (Parquet, by ingest_date)
    RAW zone -> new rows only -> Processed zone (Parquet, by ProcessingDate)
    RAW zone -> expired days -> archive

Sub-packages:

- ``sources``: topics (Kafka or a file-backed copy), zones, landed XML files, rate ticks.
- ``functions``: column-level building blocks (envelopes, XML parsing, casting, trimming).
- ``operators``: DataFrame -> DataFrame operators (validation, de-duplication, lateness, sketches,
  person history).
- ``plans``: the jobs and reports, each a function of ``(spark, data_dir)``.
- ``streaming``: windowed and stateful streaming jobs and the bounded-run helper.
"""

__version__ = "0.1.0"
