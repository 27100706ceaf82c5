"""Streaming feeds that update mart tables as Parquet files arrive in an inbox directory.

Each ``start_*`` function returns the running query. Without an ``interval`` it processes all
available data and stops; with one, such as ``"5 minutes"``, it keeps running on that trigger.
"""
