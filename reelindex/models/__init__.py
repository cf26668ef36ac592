"""Models trained on the catalogue to impute missing document fields and expand search queries."""
