"""lodgeline: a Spark-native migration and data-quality engine for hotel-booking tables.

Raw source tables are gated, copied into a RAW layer, split by declarative rules into
clean typed rows (STAGING) and quarantined rows with a reason (QUARANTINE), joined into
a wide analytics table (ANALYTICS) and reconciled into per-table PASSED/FAILED verdicts.
Everything runs as DataFrame plans, so the same code serves a laptop and a cluster.
"""

__version__ = "0.1.0"
