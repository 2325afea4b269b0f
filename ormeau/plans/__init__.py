"""The jobs: each takes DataFrames (or a SparkSession and a data folder) and
returns a lazy DataFrame."""
