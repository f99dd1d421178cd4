"""bazaarflow: marketplace order analytics on Spark.

Raw marketplace exports are cleaned into typed staging tables, then composed
into lazy DataFrame views (revenue, sellers, delivery, funnel, cohorts),
analyses, statistical tests, data-quality checks and streaming jobs.
"""

__version__ = "0.1.0"
