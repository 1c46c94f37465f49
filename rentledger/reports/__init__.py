"""Read-only reports. Each takes ``(spark, source)`` and its own options as keyword arguments."""
