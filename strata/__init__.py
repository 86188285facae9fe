"""strata: a Spark-native retail analytics engine.

Raw retail feeds land in a Bronze layer, are cleaned into Silver and shaped into a
Gold star schema, with quality gates between the layers. Around that sit change
feeds, profiling, quality monitors, anomaly rules, RFM scoring, business reports and
governance tags. Every operator is a lazy DataFrame transformation; only the plans in
``strata.plans`` and the streams in ``strata.streaming`` write.
"""

__all__ = ["context", "functions", "operators", "plans", "sources", "streaming"]
