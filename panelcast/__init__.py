"""panelcast: panel (entity x period) analytics on Spark.

Raw yearly exam results are ingested under a declared schema, rolled up to one
row per programme and year, extended with leakage-safe history features, and
then profiled, modelled, explained, compared with peers and turned into
rule-based recommendations, all as Spark DataFrame jobs.
"""

__all__ = ["spec"]
