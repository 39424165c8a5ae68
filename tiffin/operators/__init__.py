"""Generic DataFrame operators: deduplication, lookups, previews, audits,
sketches and sampling, exact medians, co-occurrence counts and graph components."""
