"""Column names and conventions shared across the library."""

# The hourly weather variables, in table order. Units are °F, percent, inch and mph.
MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "precipitation",
    "wind_speed_10m",
    "apparent_temperature",
)
VARIABLES = (*MEASURES, "weather_code")

# The values that an external provider forecasts for a station and day.
FORECAST_VALUES = (
    "tmax_f",
    "tmin_f",
    "tavg_f",
    "rh_mean",
    "wind_mean",
    "mslp_hpa",
    "tmax_p10",
    "tmax_p90",
)

READING_KEY = ("station_id", "ts")
DAY_KEY = ("station_id", "local_day")
TARGET_KEY = ("station_id", "target_day")
FORECAST_KEY = ("station_id", "provider", "target_day")

DEFAULT_TARGET = "temperature_2m"

# Fallback time zone for stations missing from the stations table.
DEFAULT_ZONE = "America/Chicago"

# Candidate names for a CSV file's time column, in priority order. If none match, the first column is used.
TIME_COLUMN_NAMES = ("date", "time")
