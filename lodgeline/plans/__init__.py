"""Whole-table jobs: cleaning, enrichment, reconciliation, migration and audits."""
