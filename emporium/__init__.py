"""emporium: an e-commerce warehouse built on Spark DataFrames.

Raw marketplace files are cleaned into a raw layer, refined into bronze and
silver models and a gold star schema (one fact, four dimensions), checked by a
data-quality suite, and queried through business analyses, dashboard measures
and dashboard datasets.  Every model is a function from DataFrames to a
DataFrame, so the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
