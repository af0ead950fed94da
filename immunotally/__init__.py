"""Clinical-trial cell-count analytics on Spark.

Loads wide sample-sheet exports into normalised tables, computes each cell
population's share of its sample, selects cohorts, compares responders with
non-responders (box-plot statistics and the Mann-Whitney U test), breaks the
baseline cohort down, checks data quality, and follows the instruments'
count feed as a stream. Every job is a function from DataFrames (or a store
folder) to a lazy DataFrame.
"""
