"""Deal analytics on Spark.

Reads stored deals-API responses, listing-page HTML, CSV extracts and earlier
result files; conforms them to one deals table; classifies products by title;
and computes counts, mean discounts, rating histograms and dashboard tables as
composable DataFrame operations.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
