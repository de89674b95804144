"""Predefined queries. Each takes a SparkSession and a table directory and returns a DataFrame.

Queries that run a job write its output to a scratch directory, which exists until the application
ends; call the job directly to persist its files. Queries that can be expressed in SQL have a
``.sql`` file of the same name alongside them, and the tests check that both give the same result.
"""
