"""flowlens: network-flow intrusion analytics on Apache Spark.

The library profiles and cleans flow tables, maps attack labels onto a
taxonomy, rebalances and splits data reproducibly, trains and evaluates MLlib
classifiers, promotes the best run, scores tables and streams, and monitors
alert rates, feature drift and risk.  Every operator is a DataFrame function,
so Catalyst plans the work and it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
