"""adtally: Spark jobs for advertising logs.

The package turns raw bid, request, impression, click and event logs into typed
tables and reports (per-deal spend, hourly counts, floor prices, privacy
lookups, file manifests), using only Spark DataFrame built-ins so that every
step runs inside the JVM and scales with the cluster.

Layout:
    functions/  column expressions (cell cleaning, lenient numbers, dates, URLs)
    sources/    readers for raw logs, TSV files, notifications and file listings
    operators/  DataFrame -> DataFrame transforms, chained with ``df.transform``
    plans/      named reports over a folder of input tables
    jobs/       batch jobs that write outputs and commit ledgers
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
