"""Spark-native data quality engine.

Measures tables (row count, null rate, duplicates, freshness, schema difference)
in one fused pass, judges each measurement against fixed limits or baselines
learned from its own history, ranks every failure with an explainable 0-100
incident score, gates pipelines on blocking failures, keeps runs, metrics,
verdicts and incidents as append-only tables and answers history questions
over them. Everything is expressed as DataFrame plans so Catalyst can prune,
push down and fuse the work.
"""

__version__ = "0.1.0"
