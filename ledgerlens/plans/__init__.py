"""End-to-end jobs. Each job function takes a SparkSession and the folder that
holds the tables and returns the job's result as a DataFrame."""
