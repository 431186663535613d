"""Jobs and reports built from the operators. Each public job takes a SparkSession and
the folder holding the landing-zone tables, and returns a DataFrame."""
