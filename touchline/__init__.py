"""Record matching and enrichment on Spark.

Given a roster of named players, stored search-result pages or a profile
catalogue, the jobs in this package extract candidates, score them by fuzzy
name and club, pick each row's best match, turn money text into amounts and
merge the results into a versioned, resumable ledger, in batch or as a
Structured Streaming job.
"""
