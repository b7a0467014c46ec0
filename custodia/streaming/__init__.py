"""Structured Streaming forms of the arrival chain.

* :mod:`custodia.streaming.arrivals` emits every new Parquet object under an
  environment prefix exactly once, across restarts.
* :mod:`custodia.streaming.dispatch` validates, gates, routes and dispatches
  the files announced by arrival notices, micro-batch by micro-batch.

Both keep their progress in a checkpoint folder, so a stopped query resumes
where it left off, and both write idempotently, so a replayed micro-batch
adds nothing.
"""
