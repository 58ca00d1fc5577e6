"""Column-level helpers. Every function takes and returns ``pyspark.sql.Column`` objects and uses
only built-in Spark expressions, so each stays inside whole-stage code generation."""
