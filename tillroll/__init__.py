"""tillroll: retail analytics and forecasting on Spark.

The package turns the raw extracts of an online shop (orders, order lines,
payments, returns, reviews, web traffic, inventory, daily store revenue) into
an audited star schema, answers recurring business questions, builds insight
datasets and forecasts daily revenue and cost of goods per store.

Every job is a function of a SparkSession and the folder that holds the raw
tables; it returns a lazy DataFrame so Catalyst can prune, push down and
plan the whole job at once.
"""

__all__ = ["session"]
