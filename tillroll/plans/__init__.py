"""Jobs: star-schema build, business questions, insights and the daily forecast.

Each public job takes a SparkSession and the folder holding the raw tables
and returns a lazy DataFrame with a fixed schema.
"""
