"""starforge: dimensional modelling, data quality and profiling on Spark,
with an arrivals star schema and its analyses as the worked example."""

__version__ = "0.1.0"
