"""hazardlens: find social-media posts that report real disasters, with Spark.

The library turns stored search pages into daily post snapshots, snapshots into
JSON messages, and messages into a table of detected events (what kind of
disaster, where).  Every step is a ``DataFrame -> DataFrame`` function so the
same code runs as a batch job or inside a restartable Structured Streaming
query.  Sub-packages:

- ``sources``   readers and writers: feed pages, snapshot files, the message topic, result tables
- ``functions`` column-level helpers: white-space stripping, word tokens, strict JSON, CSV and HTML parsing
- ``operators`` relational building blocks: lexicon scoring, gazetteer matching, dedupe, sessions, sketches
- ``plans``     end-to-end jobs and reports built from the operators
- ``streaming`` restartable streaming forms of the jobs
"""

__all__ = ["session", "tables"]
