"""lotpulse: Spark jobs that explain customer-satisfaction scores and weekly sales goals.

The library reads an auction marketplace's survey, lot, bid and tagging tables and builds
Net Promoter Score breakdowns, significance tests, comment tags and topics, weekly
average-lot-value scorecards and driver models. Every job is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
