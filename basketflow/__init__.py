"""basketflow: market-basket analytics as Spark DataFrame jobs.

Order lines go in (a typed table or headerless ``order,product`` text); baskets,
product pairs, pair counts, rankings, rules, graph measures and sketches come
out.  Every public function takes and returns DataFrames, so Catalyst plans the
whole chain and the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
