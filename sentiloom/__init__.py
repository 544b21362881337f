"""Review analytics on Spark: extraction, cleaning, features, models, layouts and streams."""
