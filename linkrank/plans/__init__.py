"""Query plan helpers that distribute large and skewed inputs evenly across the cluster."""
