"""tabfeed: Spark jobs for messy tab-separated catalogue feeds such as app-store listings.

The package lands listings from a message topic and a spool folder, merges and cleans
them, profiles them, and trains and compares rating models. Every step is a plain
DataFrame transformation, a Structured Streaming query or a Spark ML stage, so the
work runs distributed on the caller's cluster.

Subpackages:

* ``functions``  column expressions (payload decoding, field splitting, strict number parsing)
* ``operators``  schema-independent DataFrame operators (cleaning, profiling, set operations)
* ``sources``    batch and streaming readers and writers (delimited files, Parquet, topics, spools)
* ``streaming``  checkpointed sinks and running aggregates
* ``models``     keyed splits, feature stages, regressors and evaluation
* ``plans``      the listing recipes and the named jobs built from them
"""

__version__ = "0.1.0"
