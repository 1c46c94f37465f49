"""Statistical models. Each takes ``(spark, source)``, fits on Spark and returns its estimates."""
