"""Analytics for rankings and their underlying graphs."""
