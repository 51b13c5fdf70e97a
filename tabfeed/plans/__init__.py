"""The listing recipe and the named jobs built on it.

``listings`` parses the three feeds into 13 raw text fields, stacks them and applies the
cleaning rules. The job modules each hold functions of ``(spark, tables_folder)``:
``feeds`` (parsing, cleaning, quarantine, feed profiles, per-app and per-partition
histories), ``reports`` (summaries of cleaned listings), ``raw_profiles`` (the dirt before
cleaning), ``modeling`` (split, features, rating models) and ``streams`` (landings,
running counts, stream cleaning and scoring).
"""
