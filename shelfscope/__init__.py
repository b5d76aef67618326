"""Product-catalog analytics on Spark.

Loads CSV snapshots of product listings, drops invalid rows, keeps the rest
in a store partitioned by category, scores every product by rating per
price, ranks it by reviews and publishes top-k reports of the best-selling,
most-reviewed and best-value products for any number of categories at once.
"""

__all__ = ["schema"]
