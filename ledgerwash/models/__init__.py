"""Models that are trained and applied as Spark jobs. Each has ``fit`` and ``predict``."""
