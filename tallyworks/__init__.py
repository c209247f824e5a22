"""tallyworks: batch and streaming analytics jobs expressed as Spark DataFrame plans.

The package turns a handful of classic small-data analyses -- word counts, keyed
tallies, integer-row statistics, social-activity rankings, market-basket mining and a
logistic diabetes classifier -- into parameterised DataFrame operators that run
unchanged on a laptop or a large cluster.

Layout:

* ``sources``   -- readers and writers (parquet tables, text lines, CSV, JSON, declared schemas)
* ``functions`` -- Column -> Column building blocks (tokenising, integer parsing, formatting)
* ``operators`` -- DataFrame -> DataFrame operators grouped by domain
* ``plans``     -- end-to-end batch jobs that read, validate, compute and write
* ``streaming`` -- Structured Streaming jobs with checkpointed, exactly-once results
* ``llm``       -- operators that prepare text corpora for training language models
* ``catalog``   -- one function per named query, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
