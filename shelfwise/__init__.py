"""shelfwise: retail decision analytics on Spark.

Turns raw till lines, stock feeds, planograms and clearance requests into
replenishment plans, three-system stock reconciliation, clearance route
choices and shelf-space reviews. Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own column expressions, joins, aggregates and
windows, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
