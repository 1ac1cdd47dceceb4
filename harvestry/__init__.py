"""harvestry: crawl-data processing on Apache Spark.

The library maintains a URL frontier, cleans and filters links, applies robots
rules and sitemaps, extracts text, metadata and outlinks from captured pages,
produces page records and JSON messages, announces shops whose crawl has
finished, and answers crawl status and throughput questions, all as DataFrame
and Structured Streaming jobs.

Layout:

* ``functions``  column expressions and small per-row helpers (URLs, charsets, HTML)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    table readers, seed parsing and sinks (snapshots, outbox, archive)
* ``plans``      end-to-end batch jobs over a folder of tables
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
