"""shelfwise: retail sales analytics on Spark.

Lands daily store extracts, profiles and cleans them, joins them into one
wide table at sales grain, and answers the chain's recurring business
questions over it, as DataFrame plans that run the same on a laptop or a
cluster.
"""
