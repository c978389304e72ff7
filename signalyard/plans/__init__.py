"""Predefined pipelines and reports. Each takes a SparkSession and a data directory, and returns a DataFrame.

Terminology:

* The *first sample* of a channel at a timestamp is the one with the lowest ``seq``, whether or not it is valid.
* A *reading* is the first valid sample with a finite numeric value at a timestamp.
* A file is *valid* if it ends in ``.mf4`` and all its blocks are complete, and *current* if it is also
  the latest upload with a complete file name for its output name.

Reports that can be expressed in SQL have an equivalent DuckDB query in ``sql/``; the tests compare the results.
"""
