"""Spark-native weather warehouse.

Loads a raw weather feed (location list, daily and hourly measurements, past
and current forecasts) into staging tables and a star schema, and answers
forecast-accuracy and weather-impact questions on top of it.  Every job is a
DataFrame plan: the library never collects a table to the driver.
"""

from nimbuspark.session import build_session, checkpoint_root, warehouse_root

__all__ = ["build_session", "checkpoint_root", "warehouse_root"]
