"""Jobs of the arrivals warehouse. Each module's public functions named after a
query take a SparkSession and the folder of raw inputs and return a DataFrame."""
