"""Whole passes built from the operators: resolve, enrich, backfill, catalogue runs."""
