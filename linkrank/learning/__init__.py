"""Models trained on the graph. Features are Spark aggregations and scoring runs in Spark SQL."""
