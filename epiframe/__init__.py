"""epiframe: case-surveillance data jobs on Spark.

Loads and validates a case feed and its reference files (postal geography, population,
demographic groups, hospitals), publishes versioned report facts, and answers gap-free
daily or cumulative reports by nation, state or district and demographic case-share
series, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
