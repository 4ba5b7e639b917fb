"""Shared SQL (DuckDB dialect) for the cleaned and derived tables.

Each constant is a ``WITH`` list entry that states, independently of the
Spark code, what a derived table holds.  The report modules combine them
into full statements that the tests run over the raw tables registered as
views under their own names.
"""

from .. import preset

WS = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def norm(expr: str) -> str:
    """Upper-case and strip outer Unicode white space."""
    return f"regexp_replace(upper({expr}), '^{WS}+|{WS}+$', '', 'g')"


def hour(expr: str) -> str:
    return f"CASE WHEN split_part({expr}, ':', 1) = '24' THEN '00' ELSE split_part({expr}, ':', 1) END"


def dec(expr: str) -> str:
    return f"TRY_CAST(replace({expr}, ',', '.') AS DOUBLE)"


CLEAN_CASES_CTE = f"""
cases_raw AS (
  SELECT DISTINCT * FROM (
    SELECT provincia_iso, sexo, grupo_edad, fecha, num_casos, num_hosp, num_uci, num_def FROM case_counts
    UNION ALL
    SELECT provincia_iso, sexo, grupo_edad, fecha, num_casos, num_hosp, num_uci, num_def FROM cases_over_60)
),
clean_cases AS (
  SELECT CASE WHEN {norm('provincia_iso')} = 'NC' THEN 'NA' ELSE {norm('provincia_iso')} END AS provincia_iso,
         {norm('sexo')} AS sexo, {norm('grupo_edad')} AS grupo_edad,
         CAST(fecha AS DATE) AS fecha,
         CAST(num_casos AS BIGINT) AS num_casos, CAST(num_hosp AS BIGINT) AS num_hosp,
         CAST(num_uci AS BIGINT) AS num_uci, CAST(num_def AS BIGINT) AS num_def
  FROM cases_raw
)"""

_FILL = preset.WEATHER_FILL_COLUMNS
_TIE = "concat_ws(chr(2), " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(1))" for c in _FILL) + ")"


def _filled_cte(name: str, partition: str, order: str) -> str:
    over_upto = f"OVER (PARTITION BY {partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)" \
        if partition else f"OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    over_all = f"OVER (PARTITION BY {partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)" \
        if partition else f"OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    cols = ",\n    ".join(
        f"coalesce({c}, last_value({c} IGNORE NULLS) {over_upto}, first_value({c} IGNORE NULLS) {over_all}) AS {c}"
        for c in _FILL)
    return f"""
{name} AS (
  SELECT fecha, indicativo, nombre, provincia, file_name,
    {cols}
  FROM weather_daily
)"""


def _typed_cte(src: str, name: str) -> str:
    decs = ",\n    ".join(
        f"{dec(f'CASE WHEN {c} = {chr(39)}Ip{chr(39)} THEN {chr(39)}0,0{chr(39)} ELSE {c} END') if c == 'prec' else dec(c)} AS {c}"
        for c in preset.WEATHER_DECIMAL_COLUMNS)
    hours = ",\n    ".join(f"{hour(c)} AS {c}" for c in preset.WEATHER_HOUR_COLUMNS)
    bad = ", ".join(f"'{h}'" for h in preset.INVALID_GUST_HOURS)
    out_cols = ", ".join(
        f"CASE WHEN t.hora_racha IN ({bad}) THEN m.mode_hour ELSE t.hora_racha END AS hora_racha"
        if c == "hora_racha" else f"t.{c}" for c in preset.CLEAN_WEATHER_COLUMNS)
    return f"""
{name}_typed AS (
  SELECT CAST(fecha AS DATE) AS fecha, provincia,
    CAST(altitud AS DOUBLE) AS altitud, CAST(dir AS DOUBLE) AS dir,
    {decs},
    {hours}
  FROM {src}
),
{name}_modes AS (
  SELECT provincia, arg_min(hora_racha, (-n, hora_racha)) AS mode_hour FROM (
    SELECT provincia, hora_racha, count(*) AS n FROM {name}_typed
    WHERE hora_racha IS NOT NULL AND hora_racha NOT IN ({bad}) GROUP BY ALL) GROUP BY provincia
),
{name} AS (
  SELECT {out_cols}
  FROM {name}_typed t LEFT JOIN {name}_modes m USING (provincia)
)"""


CLEAN_WEATHER_CTE = (_filled_cte("weather_filled", "indicativo", f"concat_ws(chr(2), fecha, {_TIE})")
                     + "," + _typed_cte("weather_filled", "clean_weather"))
CLEAN_WEATHER_UNKEYED_CTE = (_filled_cte("weather_filled_unkeyed", "", f"concat_ws(chr(2), file_name, fecha, {_TIE})")
                             + "," + _typed_cte("weather_filled_unkeyed", "clean_weather_unkeyed"))

CODED_WEATHER_CTE = """
coded_weather AS (
  SELECT w.*, c.provincia_iso FROM clean_weather w JOIN region_codes c ON w.provincia = c.provincia
)"""

DAILY_CTE = """
daily AS (
  SELECT c.provincia_iso, c.sexo, c.grupo_edad, c.fecha, c.num_casos, c.num_hosp, c.num_uci, c.num_def,
         w.provincia, w.altitud, w.temp_med, w.prec, w.temp_min, w.hora_temp_min, w.temp_max,
         w.hora_temp_max, w.dir, w.vel_media, w.racha, w.hora_racha, w.pres_max, w.hora_pres_max,
         w.pres_min, w.hora_pres_min, w.sol
  FROM clean_cases c JOIN coded_weather w ON c.fecha = w.fecha AND c.provincia_iso = w.provincia_iso
)"""

CENSUS_CTE = f"""
census_named AS (
  SELECT coalesce(a.weather_name, n.census_name) AS provincia, n.anio, n.total FROM (
    SELECT {norm('substr(provincias, 4)')} AS census_name, CAST(anio AS INTEGER) AS anio,
           TRY_CAST(replace(total, '.', '') AS BIGINT) AS total
    FROM census_population WHERE anio >= {preset.CENSUS_MIN_YEAR}) n
  LEFT JOIN region_aliases a ON a.census_name = n.census_name
),
growth AS (
  SELECT provincia, pop_2019, pop_2022,
         pow(CAST(pop_2022 AS DOUBLE) / CAST(pop_2019 AS DOUBLE), 1.0 / 3.0) - 1.0 AS annual_rate,
         pow(1.0 + (pow(CAST(pop_2022 AS DOUBLE) / CAST(pop_2019 AS DOUBLE), 1.0 / 3.0) - 1.0), 1.0 / 12.0) - 1.0 AS monthly_rate
  FROM (SELECT provincia, max(CASE WHEN anio = {preset.BASE_YEAR} THEN total END) AS pop_2019,
               max(CASE WHEN anio = {preset.END_YEAR} THEN total END) AS pop_2022
        FROM census_named GROUP BY provincia)
),
population AS (
  SELECT g.provincia, CAST(m.month AS DATE) AS month,
         CAST(round_even(p.total * pow(1.0 + g.monthly_rate, CAST(month(m.month) AS DOUBLE)), 0) AS BIGINT) AS population,
         CASE WHEN p.total IS NOT NULL AND g.monthly_rate IS NOT NULL THEN g.monthly_rate END AS monthly_rate
  FROM growth g
  CROSS JOIN (SELECT unnest(generate_series(DATE '{preset.PANEL_FIRST_MONTH}', DATE '{preset.PANEL_LAST_MONTH}', INTERVAL 1 MONTH)) AS month) m
  LEFT JOIN (SELECT provincia, anio + 1 AS year, max(total) AS total FROM census_named GROUP BY provincia, anio) p
    ON p.provincia = g.provincia AND p.year = year(m.month)
)"""


def exact_mean_sql(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,6))) AS DOUBLE) / CAST(count({c}) AS DOUBLE)"


def panel_cte(means: list[str]) -> str:
    aggs = ",\n    ".join(f"{exact_mean_sql(c)} AS {c}" for c in means)
    sel = ", ".join(f"m.{c}" for c in means)
    return f"""
monthly AS (
  SELECT date_trunc('month', fecha) AS month, provincia, sum(num_casos) AS num_casos,
    {aggs}
  FROM daily GROUP BY 1, 2
),
panel AS (
  SELECT strftime(m.month, '%Y-%m') AS fecha, m.provincia, {sel},
         round_even(CAST(m.num_casos AS DOUBLE) / CAST(p.population AS DOUBLE) * 100000.0 * 100.0, 0) / 100.0 AS tasa_incidencia
  FROM monthly m JOIN population p ON p.provincia = m.provincia AND p.month = m.month
)"""


PANEL_CTE = panel_cte(preset.PANEL_MEANS)


def with_(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


PANEL_BASE = with_(CLEAN_CASES_CTE, CLEAN_WEATHER_CTE, CODED_WEATHER_CTE, DAILY_CTE, CENSUS_CTE, PANEL_CTE)
