"""Column functions and window specifications. As in `pyspark.sql.functions`, a string argument names a column."""
