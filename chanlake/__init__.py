"""chanlake: a Spark-native warehouse for shop-channel posts and their photos.

The library lands channel posts and photos in a file lake, loads them into
append-only raw tables, stages and models them as a star schema (channels,
calendar, messages, object detections), runs an object detector over new
photos on the executors, checks the quality of the tables and answers the
serving layer's reports.  Every step is a DataFrame transformation; the only
Python that runs inside tasks is the pluggable detector.

Layout:

* ``functions``  - column expressions (JSON fields, integers, ISO instants,
  LIKE patterns, surrogate keys)
* ``sources``    - the message lake, the image lake and the channel feed
* ``operators``  - ingest, staging, marts, reports, vision, quality checks,
  sketches and document profiling, each a function from DataFrames to a
  DataFrame
* ``plans``      - multi-step jobs that write tables (mart builds, the daily
  refresh, backfills, incremental merges, batch report serving) and the
  table-folder entry points
* ``streaming``  - Structured Streaming versions of the loads and aggregates
"""

from datetime import datetime, timezone

DEFAULT_RUN_TS = datetime(2026, 6, 1, 0, 0, 0, tzinfo=timezone.utc)

__all__ = ["DEFAULT_RUN_TS"]
