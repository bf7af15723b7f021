"""Student enrollment reporting and analytics on Apache Spark."""
