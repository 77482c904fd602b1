"""gridlens: an electricity-data warehouse built from Spark DataFrame jobs.

Raw API responses land in append-only response logs (bronze).  Silver flattens
and types them, keeps versioned catalogs and the latest value of every series
point.  Gold publishes a star schema and monthly marts.  Every step is a
function from DataFrames to a DataFrame, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
