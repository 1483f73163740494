"""linetally: MapReduce-style text analytics as Spark DataFrame jobs.

Word counts over a corpus, mean response sizes per host over access logs,
relative frequencies of following items in purchase histories (as pairs or as
one map per item) and mutual friends over friend-list exports.  Every operator
is a function from DataFrame to DataFrame built from Spark's own expressions,
so Catalyst plans the shuffles and the work scales with the cluster.
"""

__version__ = "0.1.0"
