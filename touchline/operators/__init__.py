"""DataFrame-to-DataFrame operators: cleaning, extraction, matching, merges."""
