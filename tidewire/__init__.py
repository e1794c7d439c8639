"""tidewire: Spark jobs for world-news event analytics and nested movie documents.

The package is a set of functions from DataFrames to DataFrames:

* ``functions``  column expressions (parsing, dates, languages, display formats)
* ``sources``    readers and writers (raw ZIP archives, manifests, lookups, stored tables)
* ``operators``  relational building blocks (mention enrichment, the five news
                 questions, document predicates, search, comment updates)
* ``plans``      whole jobs that read input tables from a folder and publish results
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
