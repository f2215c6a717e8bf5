"""Structured Streaming jobs: tables kept current as exports and pages arrive.

Every job reads its source with ``readStream`` and writes through
``foreachBatch`` into partitioned tables. Each batch's write is idempotent
(a merge by key, or an overwrite of the batch's own partition), so a batch
replayed after a failure changes nothing; progress lives in the query's
checkpoint under the session's shared checkpoint folder.
"""
