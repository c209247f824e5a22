"""Structured Streaming jobs with exactly-once, restartable results.

Every job reads a file stream with a declared schema and keeps its progress in a
checkpoint folder.  Results are kept in one of two ways:

* append-only outputs (deduplicated activities) use Spark's file sink, whose commit
  log makes each row appear once across restarts;
* keyed running tables (counts, dictionaries, baskets, account summaries) are
  *merge tables*: every micro-batch commits its partial aggregate as one part named
  by the batch id (a replayed batch finds it committed and skips it), and reading the table
  merges all parts with the aggregate's own combine rule (sum, min, max, set union).
  A batch therefore costs work proportional to the batch, not to the table.

Redelivered activities are dropped across batches by a watermarked
``dropDuplicates``, whose state Spark checkpoints and expires once no copy can still
arrive.
"""
