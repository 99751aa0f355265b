"""loglens: web access-log analytics as Spark DataFrame jobs.

Raw Common Log Format lines (or any format, through a parser you supply)
become typed request records; composable operators then compute parse
counts, size statistics, status histograms, rankings, daily and hourly
series, 404 breakdowns, sessions, link ranks and the full traffic report.
"""
