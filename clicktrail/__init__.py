"""clicktrail: web advertising and clickstream analytics on Spark.

Raw pixel events (page views, product views, cart adds, purchases, catalog
records) and ad-link clicks are turned into classified traffic-source rows
("touches"), matched click-to-landing pairs, hourly and daily link and region
reports, visitor sessions and activity, product reports and last-click
attribution.  Every job is a function from DataFrames to a DataFrame built
from Spark's built-in functions, so Catalyst plans it and it scales with the
cluster.
"""

__version__ = "0.1.0"
