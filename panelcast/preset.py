"""Column names, sentinels and parameters of the regional case/weather panel.

Operators take column names as arguments; the jobs in ``plans`` and
``jobs`` pass these.
"""

from __future__ import annotations

# Raw case extract columns, in file order (bound by position).
CASE_COLUMNS = [
    "provincia_iso", "sexo", "grupo_edad", "fecha",
    "num_casos", "num_hosp", "num_uci", "num_def",
]
CASE_TEXT_COLUMNS = ["provincia_iso", "sexo", "grupo_edad"]
CASE_COUNT_COLUMNS = ["num_casos", "num_hosp", "num_uci", "num_def"]

# Raw daily weather columns (bound by name).
WEATHER_COLUMNS = [
    "fecha", "indicativo", "nombre", "provincia", "altitud", "temp_med", "prec",
    "temp_min", "hora_temp_min", "temp_max", "hora_temp_max", "dir", "vel_media",
    "racha", "hora_racha", "pres_max", "hora_pres_max", "pres_min", "hora_pres_min",
    "sol", "file_name",
]
# Decimal-comma measures parsed to double.
WEATHER_DECIMAL_COLUMNS = [
    "temp_med", "prec", "temp_min", "temp_max", "vel_media", "racha",
    "pres_max", "pres_min", "sol",
]
# Whole-number measures cast to double.
WEATHER_INTEGER_COLUMNS = ["altitud", "dir"]
WEATHER_HOUR_COLUMNS = [
    "hora_temp_min", "hora_temp_max", "hora_racha", "hora_pres_max", "hora_pres_min",
]
# Columns of the cleaned weather table, in output order.
CLEAN_WEATHER_COLUMNS = [
    "fecha", "provincia", "altitud", "temp_med", "prec", "temp_min", "hora_temp_min",
    "temp_max", "hora_temp_max", "dir", "vel_media", "racha", "hora_racha",
    "pres_max", "hora_pres_max", "pres_min", "hora_pres_min", "sol",
]
# Columns the gap fill repairs (everything a station may leave empty).
WEATHER_FILL_COLUMNS = [
    "altitud", "temp_med", "prec", "temp_min", "hora_temp_min", "temp_max",
    "hora_temp_max", "dir", "vel_media", "racha", "hora_racha", "pres_max",
    "hora_pres_max", "pres_min", "hora_pres_min", "sol",
]

# Whole-value sentinels.
UNKNOWN_REGION_CODE = "NC"      # an unknown region code, recoded to ...
REGION_CODE_NA = "NA"           # ... the real code NA (never a null)
TRACE_RAIN = "Ip"               # rain too small to measure
TRACE_RAIN_VALUE = "0,0"
MIDNIGHT_END = "24"             # hour 24 is written as 00
MIDNIGHT = "00"
# Gust hours that cannot occur and are replaced by the region's mode.
INVALID_GUST_HOURS = ["72", "75", "79", "80"]

# Monthly panel.
PANEL_MEANS = ["altitud", "temp_med", "prec", "dir", "vel_media", "racha", "pres_min", "sol"]
PANEL_EXTRA_MEANS = ["temp_min", "temp_max", "pres_max"]
PANEL_COLUMNS = ["fecha", "provincia"] + PANEL_MEANS + ["tasa_incidencia"]
RATE = "tasa_incidencia"
PER_PEOPLE = 100000

# Population projection.
CENSUS_MIN_YEAR = 2013
BASE_YEAR = 2019
END_YEAR = 2022
PANEL_FIRST_MONTH = "2020-01-01"
PANEL_LAST_MONTH = "2023-02-01"
CENSUS_PREFIX_LENGTH = 3

# Models.
TRAIN_START = "2020-01-01"
TRAIN_CUTOFF = "2022-01-01"
HASH_FEATURES = 6
MODEL_FEATURES = ["month"] + PANEL_MEANS + [f"hash_{i}" for i in range(HASH_FEATURES)]
OLS_TERMS = ["const"] + MODEL_FEATURES
TREE_GRID = [2, 4, 8, 16, 32, 64, 128, 256]
FORECAST_LAGS = 10
FORECAST_STEPS = 12
FORECAST_TREES = 256
FORECAST_SEED = 112
DEFAULT_SEED = 123
TEST_SIZE = 0.3
N_FOLDS = 5
CLUSTER_FEATURES = PANEL_MEANS + [RATE]

# Names used in the metrics table.
MODEL_LINEAR = "Regresión Lineal Múltiple"
MODEL_FOREST = "Random Forest Regresión"
MODEL_FORECASTER = "ForecasterAutoreg"
