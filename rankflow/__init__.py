"""rankflow: influence ranking of large directed graphs on Spark.

The package ranks the vertices of follower networks (and any other directed
multigraph) with a damped, unnormalized PageRank-style recurrence:

    r_0(v) = initial_rank                      for every vertex with an out-edge
    r_k(v) = (1 - d) + d * sum_{u -> v} r_{k-1}(u) / out_degree(u)

iterated until the largest change between adjacent rounds, tested every
``check_every`` rounds, falls below a tolerance.  Around that core it loads
edge lists (parquet tables or raw text), builds adjacency and rank-state
tables, saves and resumes intermediate state, compares rank snapshots and
writes globally sorted rankings.

Sub-packages:

* ``rankflow.functions`` - column expressions (tokenizing, id and action
  normalization, UTC days) that stay inside Spark's code generation.
* ``rankflow.sources``   - table readers, text parsers with quarantine, and
  text sinks.
* ``rankflow.operators`` - DataFrame-to-DataFrame graph operators and the
  iterative ranking engine.
* ``rankflow.plans``     - complete jobs that read a folder of tables and
  return a result DataFrame.
* ``rankflow.streaming`` - Structured Streaming jobs over the follow-event
  log and landing edge files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
