"""Film catalogue ingestion, content-based recommendations and service monitoring on Spark."""
