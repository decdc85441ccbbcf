"""Column layout of the raw feed and of the warehouse tables.

The feed has no primary keys and every column is nullable.  A location is the
pair ``(postal_code, country)``; postal codes repeat across countries.  Units
are part of the column names and are never converted.
"""

from __future__ import annotations

LOCATION = ["postal_code", "country"]

FEED_TABLES = [
    "postal_codes",
    "forecast_day",
    "forecast_history_day",
    "forecast_history_hour",
    "forecast_hour",
    "history_day",
    "history_hour",
]
LOCATION_SNAPSHOT = "postal_codes_refresh"
READING_TABLES = [
    "forecast_day",
    "forecast_history_day",
    "history_day",
    "history_hour",
    "forecast_hour",
    "forecast_history_hour",
]
FORECAST_TABLES = {"forecast_day", "forecast_history_day", "forecast_hour", "forecast_history_hour"}
DAILY_TABLES = {"forecast_day", "forecast_history_day", "history_day"}

# Daily measure columns, in feed order, with their Spark types.
DAILY_MEASURES = {
    "avg_temperature_air_2m_f": "decimal(5,1)",
    "avg_temperature_feelslike_2m_f": "decimal(5,1)",
    "tot_precipitation_in": "decimal(5,2)",
    "tot_snowfall_in": "decimal(5,2)",
    "avg_wind_speed_10m_mph": "decimal(5,1)",
    "avg_humidity_relative_2m_pct": "int",
    "avg_pressure_mean_sea_level_mb": "decimal(5,1)",
    "avg_cloud_cover_tot_pct": "int",
    "avg_radiation_solar_total_wpm2": "decimal(5,1)",
}

# Hourly measure columns, in feed order, with their Spark types.
HOURLY_MEASURES = {
    "temperature_air_2m_f": "decimal(5,1)",
    "temperature_feelslike_2m_f": "decimal(5,1)",
    "precipitation_in": "decimal(5,2)",
    "snowfall_in": "decimal(5,2)",
    "wind_speed_10m_mph": "decimal(5,1)",
    "humidity_relative_2m_pct": "int",
    "pressure_mean_sea_level_mb": "decimal(5,1)",
    "cloud_cover_pct": "int",
    "radiation_solar_total_wpm2": "decimal(5,1)",
}

# Warehouse names of the daily measures (daily fact columns).
DAILY_FACT_MEASURES = {
    "avg_temperature_air_2m_f": "temperature_air_f",
    "avg_temperature_feelslike_2m_f": "feels_like_temperature_f",
    "tot_precipitation_in": "precipitation_in",
    "tot_snowfall_in": "snowfall_in",
    "avg_wind_speed_10m_mph": "wind_speed_mph",
    "avg_humidity_relative_2m_pct": "humidity_pct",
    "avg_pressure_mean_sea_level_mb": "pressure_mb",
    "avg_cloud_cover_tot_pct": "cloud_cover_pct",
    "avg_radiation_solar_total_wpm2": "solar_radiation_wpm2",
}

# Warehouse names of the hourly measures (hourly fact columns).
HOURLY_FACT_MEASURES = {
    "temperature_air_2m_f": "temperature_air_f",
    "temperature_feelslike_2m_f": "feels_like_temperature_f",
    "precipitation_in": "precipitation_in",
    "snowfall_in": "snowfall_in",
    "wind_speed_10m_mph": "wind_speed_mph",
    "humidity_relative_2m_pct": "humidity_pct",
    "pressure_mean_sea_level_mb": "pressure_mb",
    "cloud_cover_pct": "cloud_cover_pct",
    "radiation_solar_total_wpm2": "radiation_solar_total_wpm2",
}

_PLACE = {"postal_code": "string", "city_name": "string", "country": "string"}

# Columns a load needs from each feed table.  Extra columns pass through.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "postal_codes": dict(_PLACE),
    "postal_codes_refresh": dict(_PLACE),
    "history_day": {**_PLACE, "date_valid_std": "date", **DAILY_MEASURES},
    "forecast_history_day": {**_PLACE, "date_valid_std": "date",
                             "time_init_utc": "timestamp_ntz", **DAILY_MEASURES},
    "forecast_day": {**_PLACE, "date_valid_std": "date", "time_init_utc": "timestamp_ntz"},
    "history_hour": {**_PLACE, "time_valid_utc": "timestamp_ntz",
                     "time_valid_lcl": "timestamp_ntz", **HOURLY_MEASURES},
    "forecast_history_hour": {**_PLACE, "time_valid_utc": "timestamp_ntz",
                              "time_valid_lcl": "timestamp_ntz",
                              "time_init_utc": "timestamp_ntz", **HOURLY_MEASURES},
    "forecast_hour": {**_PLACE, "time_valid_utc": "timestamp_ntz",
                      "time_init_utc": "timestamp_ntz"},
}

# Valid-time column of each reading table.
VALID_TIME = {
    "history_day": "date_valid_std",
    "forecast_history_day": "date_valid_std",
    "forecast_day": "date_valid_std",
    "history_hour": "time_valid_utc",
    "forecast_history_hour": "time_valid_utc",
    "forecast_hour": "time_valid_utc",
}

# Full column lists of the feed tables, in feed order.
FEED_COLUMNS: dict[str, list[str]] = {
    "postal_codes": list(_PLACE),
    "postal_codes_refresh": list(_PLACE),
    "history_day": [*_PLACE, "date_valid_std", "doy_std", *DAILY_MEASURES],
    "forecast_history_day": [*_PLACE, "date_valid_std", "time_init_utc", "doy_std", *DAILY_MEASURES],
    "forecast_day": [*_PLACE, "date_valid_std", "time_init_utc", "doy_std", *DAILY_MEASURES],
    "history_hour": [*_PLACE, "time_valid_utc", "time_valid_lcl", *HOURLY_MEASURES],
    "forecast_history_hour": [*_PLACE, "time_valid_utc", "time_valid_lcl", "time_init_utc",
                              *HOURLY_MEASURES],
    "forecast_hour": [*_PLACE, "time_valid_utc", "time_valid_lcl", "time_init_utc", *HOURLY_MEASURES],
}
