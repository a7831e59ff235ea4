"""DataFrame transformations for cleaning, validation, enrichment and ranking."""
