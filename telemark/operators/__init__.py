"""Multi-step DataFrame operators built from Spark's joins, aggregates and windows."""
