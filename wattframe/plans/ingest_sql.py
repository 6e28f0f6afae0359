"""Reference SQL (DuckDB dialect) stating what the ingest queries return.

Each constant is a self-contained query over the landed tables registered
as views under their own names.  The test suite runs them in DuckDB and
compares the results with the Spark plans of ``wattframe.plans.ingest``.
"""

PARSED_HISTORY = """
parsed_history AS (
  SELECT site_id,
    coalesce(try_strptime(trim(valid_time), '%Y-%m-%d %H:%M:%S'),
             try_strptime(trim(valid_time), '%Y-%m-%d')) AS valid_time,
    coalesce(try_strptime(trim(run_time), '%Y-%m-%d %H:%M:%S'),
             try_strptime(trim(run_time), '%Y-%m-%d')) AS run_time,
    coalesce(try_strptime(trim(time_max), '%Y-%m-%d %H:%M:%S'),
             try_strptime(trim(time_max), '%Y-%m-%d')) AS time_max,
    CASE WHEN isnan(u10) THEN NULL ELSE u10 END AS u10,
    CASE WHEN isnan(v10) THEN NULL ELSE v10 END AS v10,
    CASE WHEN isnan(dewpoint_k) THEN NULL ELSE dewpoint_k END AS dewpoint_k,
    CASE WHEN isnan(temp_k) THEN NULL ELSE temp_k END AS temp_k,
    CASE WHEN isnan(surface_pressure_pa) THEN NULL ELSE surface_pressure_pa END
      AS surface_pressure_pa,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN isnan(wind_deg) THEN NULL ELSE wind_deg END AS wind_deg,
    CASE WHEN isnan(humidity_rh) THEN NULL ELSE humidity_rh END AS humidity_rh
  FROM weather_history
)"""

PARSE_HISTORY_TIMES = f"""
WITH {PARSED_HISTORY}
SELECT * FROM parsed_history
WHERE valid_time IS NOT NULL AND run_time IS NOT NULL
"""

RESUME = f"""
{PARSED_HISTORY},
resume AS (
  SELECT coalesce(CAST(max(run_time) AS DATE) + 1, DATE '2023-01-01') AS start_date,
         DATE '2024-01-21' AS end_date
  FROM parsed_history
  WHERE valid_time IS NOT NULL AND run_time IS NOT NULL
)"""

RESUME_RANGE = f"WITH {RESUME} SELECT start_date, end_date FROM resume"

WINDOWS = f"""
{RESUME},
ticks AS (
  SELECT CAST(t AS DATE) AS window_start, end_date FROM resume,
    unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
                           INTERVAL 3 DAY)) AS g(t)
  WHERE start_date <= end_date
  UNION
  SELECT end_date, end_date FROM resume WHERE start_date <= end_date
),
windows AS (
  SELECT window_start, least(window_start + 3, end_date) AS window_end FROM ticks
)"""

INGEST_WINDOWS = f"WITH {WINDOWS} SELECT window_start, window_end FROM windows"

MANIFEST = f"""
{WINDOWS},
manifest AS (
  SELECT s.site_id, w.window_start, w.window_end,
    replace(s.site_name, ' ', '_') || '_' || strftime(w.window_start, '%Y-%m-%d')
      || '_' || strftime(w.window_end, '%Y-%m-%d') || '.grib' AS file_name,
    s.lat + 0.25 AS north, s.lon - 0.25 AS west,
    s.lat - 0.25 AS south, s.lon + 0.25 AS east
  FROM weather_sites s CROSS JOIN windows w
)"""

INGEST_MANIFEST = f"WITH {MANIFEST} SELECT * FROM manifest"

PENDING_DOWNLOADS = f"""
WITH {MANIFEST},
failed AS (
  SELECT site_id, window_start, window_end, count(*) AS n,
    arg_max(error, (landed_at, error)) AS last_error
  FROM landed_files WHERE status = 'failed'
  GROUP BY ALL
)
SELECT m.site_id, m.window_start, m.window_end,
  CAST(coalesce(f.n, 0) AS INTEGER) AS failed_attempts,
  regexp_extract(f.last_error, '^[^\\r\\n]*') AS last_error
FROM manifest m
LEFT JOIN failed f USING (site_id, window_start, window_end)
WHERE NOT EXISTS (
  SELECT 1 FROM landed_files l
  WHERE l.status = 'ok' AND l.site_id = m.site_id
    AND l.window_start = m.window_start AND l.window_end = m.window_end)
"""

DECODED = """
decoded0 AS (
  SELECT site_id, source_file, run_time, step_hours,
    coalesce(valid_time, run_time + step_hours * INTERVAL 1 HOUR) AS valid_time,
    latitude, longitude,
    coalesce(u10, u_component_of_wind_10m) AS u10r,
    coalesce(v10, v_component_of_wind_10m) AS v10r,
    coalesce(d2m, dewpoint_temperature_2m) AS dr,
    coalesce(t2m, temperature_2m) AS tr,
    coalesce(sp, surface_pressure) AS pr
  FROM weather_grid
),
decoded1 AS (
  SELECT * EXCLUDE (u10r, v10r, dr, tr, pr),
    CASE WHEN isnan(u10r) OR u10r = 9999 THEN NULL ELSE u10r END AS u10,
    CASE WHEN isnan(v10r) OR v10r = 9999 THEN NULL ELSE v10r END AS v10,
    CASE WHEN isnan(dr) OR dr = 9999 THEN NULL ELSE dr END AS dewpoint_k,
    CASE WHEN isnan(tr) OR tr = 9999 THEN NULL ELSE tr END AS temp_k,
    CASE WHEN isnan(pr) OR pr = 9999 THEN NULL ELSE pr END AS surface_pressure_pa
  FROM decoded0
),
decoded AS (
  SELECT *,
    sqrt(u10 * u10 + v10 * v10) AS wind_speed,
    CASE WHEN u10 = 0 AND v10 = 0 THEN 180.0
         ELSE (degrees(atan2(-u10, -v10)) + 360) % 360 END AS wind_deg,
    CASE WHEN temp_k IS NULL OR dewpoint_k IS NULL THEN NULL
         ELSE least(100.0, greatest(0.0,
           100 * exp(17.625 * (dewpoint_k - 273.15) / (243.04 + (dewpoint_k - 273.15)))
               / exp(17.625 * (temp_k - 273.15) / (243.04 + (temp_k - 273.15)))))
    END AS humidity_rh
  FROM decoded1
)"""

DECODE_WEATHER_ROWS = f"""
WITH {DECODED}
SELECT site_id, source_file, run_time, step_hours, valid_time, latitude, longitude,
  u10, v10, dewpoint_k, temp_k, surface_pressure_pa, wind_speed, wind_deg, humidity_rh
FROM decoded
"""

CELLS = """
cells0 AS (SELECT DISTINCT site_id, latitude, longitude FROM weather_grid),
centre AS (
  SELECT site_id,
    (SELECT avg(x) FROM (SELECT DISTINCT latitude AS x FROM cells0 c2
                         WHERE c2.site_id = c.site_id)) AS mlat,
    (SELECT avg(x) FROM (SELECT DISTINCT longitude AS x FROM cells0 c2
                         WHERE c2.site_id = c.site_id)) AS mlon,
    count(*) AS n_cells
  FROM cells0 c GROUP BY site_id
),
ranked_cells AS (
  SELECT c.site_id, c.latitude, c.longitude, m.n_cells,
    row_number() OVER (PARTITION BY c.site_id ORDER BY
      round((c.latitude - m.mlat) ^ 2 + (c.longitude - m.mlon) ^ 2, 10),
      c.latitude DESC, c.longitude DESC) AS rn
  FROM cells0 c JOIN centre m USING (site_id)
),
cells AS (
  SELECT site_id, latitude, longitude, CAST(n_cells AS INTEGER) AS n_cells
  FROM ranked_cells WHERE rn = 1
)"""

NEAREST_CELL_PER_SITE = f"WITH {CELLS} SELECT * FROM cells"

WEATHER_GRID_QUALITY = f"""
WITH {DECODED},
flags AS (
  SELECT g.site_id, count(*) AS n_rows,
    count(*) FILTER (WHERE coalesce(g.t2m = 9999, false) OR coalesce(g.temperature_2m = 9999, false))
      AS n_fill
  FROM weather_grid g GROUP BY g.site_id
),
dist AS (SELECT site_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM weather_grid) GROUP BY site_id),
q AS (
  SELECT site_id, count(DISTINCT source_file) AS n_files, count(DISTINCT run_time) AS n_runs,
    count(DISTINCT (latitude, longitude)) AS n_cells,
    count(*) FILTER (WHERE temp_k IS NULL) AS n_missing_temp,
    count(*) FILTER (WHERE dewpoint_k > temp_k) AS n_dew_above,
    count(*) FILTER (WHERE u10 = 0 AND v10 = 0) AS n_calm
  FROM decoded GROUP BY site_id
)
SELECT f.site_id, f.n_rows, q.n_files, q.n_runs, q.n_cells, f.n_rows - d.n_distinct AS n_repeats,
  q.n_missing_temp, f.n_fill, q.n_dew_above, q.n_calm
FROM flags f JOIN q USING (site_id) JOIN dist d USING (site_id)
"""

WEATHER_VINTAGE_INGEST = f"""
WITH {DECODED}, {CELLS}, {PARSED_HISTORY},
cand AS (
  SELECT d.site_id, d.valid_time, d.run_time, d.u10, d.v10, d.dewpoint_k, d.temp_k,
    d.surface_pressure_pa, d.wind_speed, d.wind_deg, d.humidity_rh,
    d.source_file, false AS from_history
  FROM decoded d JOIN cells c USING (site_id, latitude, longitude)
  UNION ALL
  SELECT site_id, valid_time, run_time, u10, v10, dewpoint_k, temp_k, surface_pressure_pa,
    wind_speed, wind_deg, humidity_rh, NULL, true
  FROM parsed_history WHERE valid_time IS NOT NULL AND run_time IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, valid_time ORDER BY
    run_time DESC, from_history DESC, source_file ASC, temp_k DESC NULLS LAST,
    u10 IS NULL, v10 IS NULL, dewpoint_k IS NULL, temp_k IS NULL,
    surface_pressure_pa IS NULL, wind_speed IS NULL, wind_deg IS NULL,
    humidity_rh IS NULL, u10, v10, dewpoint_k, surface_pressure_pa) AS rn
  FROM cand WHERE valid_time >= run_time + INTERVAL 1 DAY
)
SELECT site_id, valid_time, run_time, u10, v10, dewpoint_k, temp_k, surface_pressure_pa,
  wind_speed, wind_deg, humidity_rh, from_history
FROM ranked WHERE rn = 1
"""

UPSERT = """
clean_load AS (
  SELECT zone_code, ts, kind, psr_type,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value, resolution, landed_at
  FROM grid_load
),
ranked_load AS (
  SELECT *, row_number() OVER (PARTITION BY zone_code, ts, kind, psr_type
              ORDER BY landed_at DESC, value DESC NULLS LAST, resolution DESC) AS rn,
    count(*) OVER (PARTITION BY zone_code, ts, kind, psr_type) AS n_deliveries
  FROM clean_load
),
upsert AS (
  SELECT zone_code, ts, kind, psr_type, value, resolution, landed_at,
    CAST(n_deliveries AS INTEGER) AS n_deliveries
  FROM ranked_load WHERE rn = 1
)"""

LOAD_UPSERT_LATEST = f"WITH {UPSERT} SELECT * FROM upsert"

LOAD_DATA_QUALITY = f"""
WITH {UPSERT},
vol AS (
  SELECT zone_code, kind, psr_type, count(*) AS n_rows,
    count(*) FILTER (WHERE landed_at > ts + INTERVAL 1 DAY) AS n_late
  FROM grid_load GROUP BY ALL
),
dist AS (
  SELECT zone_code, kind, psr_type, count(*) AS n_distinct
  FROM (SELECT DISTINCT * FROM grid_load) GROUP BY ALL
),
rev AS (
  SELECT zone_code, kind, psr_type, count(*) FILTER (WHERE nv > 1) AS n_revised
  FROM (SELECT zone_code, ts, kind, psr_type, count(DISTINCT value) AS nv
        FROM clean_load GROUP BY ALL) GROUP BY ALL
),
nexts AS (
  SELECT *, lead(ts) OVER (PARTITION BY zone_code, kind, psr_type ORDER BY ts) AS nts
  FROM upsert
),
win AS (
  SELECT zone_code, kind, psr_type,
    count(*) FILTER (WHERE value IS NULL) AS n_missing,
    count(*) FILTER (WHERE value < 0) AS n_negative,
    coalesce(sum(floor((epoch(nts) - epoch(ts)) /
       CASE resolution WHEN 'PT15M' THEN 900 WHEN 'PT30M' THEN 1800 WHEN 'PT60M' THEN 3600 END) - 1), 0)
      AS n_gaps,
    min(ts) AS first_ts, max(ts) AS last_ts
  FROM nexts GROUP BY ALL
)
SELECT v.zone_code, v.kind, v.psr_type, v.n_rows, v.n_rows - d.n_distinct AS n_repeats,
  coalesce(r.n_revised, 0) AS n_revised, w.n_missing, w.n_negative,
  CAST(w.n_gaps AS BIGINT) AS n_gaps, v.n_late, w.first_ts, w.last_ts
FROM vol v
JOIN dist d ON v.zone_code = d.zone_code AND v.kind = d.kind
  AND v.psr_type IS NOT DISTINCT FROM d.psr_type
LEFT JOIN rev r ON v.zone_code = r.zone_code AND v.kind = r.kind
  AND v.psr_type IS NOT DISTINCT FROM r.psr_type
JOIN win w ON v.zone_code = w.zone_code AND v.kind = w.kind
  AND v.psr_type IS NOT DISTINCT FROM w.psr_type
"""

ENERGY = f"""
{UPSERT},
energy AS (
  SELECT zone_code, ts,
    max(value) FILTER (WHERE kind = 'actual_load') AS actual_load,
    max(value) FILTER (WHERE kind = 'generation' AND psr_type = 'B19') AS wind_onshore,
    max(value) FILTER (WHERE kind = 'generation' AND psr_type = 'B16') AS solar,
    max(value) FILTER (WHERE kind = 'load_forecast') AS load_forecast,
    max(value) FILTER (WHERE kind = 'generation_forecast' AND psr_type = 'B16') AS solar_forecast,
    max(value) FILTER (WHERE kind = 'generation_forecast' AND psr_type = 'B19')
      AS wind_onshore_forecast
  FROM upsert GROUP BY zone_code, ts
  HAVING bool_or(kind IN ('actual_load', 'load_forecast'))
)"""

ENERGY_SERIES_ASSEMBLY = f"WITH {ENERGY} SELECT * FROM energy"

SLOTS = f"""
{ENERGY},
slots0 AS (
  SELECT e.zone_code, e.ts, timezone(z.time_zone, e.ts) AS slot_local
  FROM energy e JOIN load_zones z USING (zone_code)
),
slots AS (
  SELECT zone_code, ts, slot_local,
    CAST((epoch(slot_local) - epoch(ts)) / 60 AS INTEGER) AS utc_offset_minutes,
    ts > min(ts) OVER (PARTITION BY zone_code, slot_local) AS repeated
  FROM slots0
)"""

WALL_CLOCK_SLOTS = f"WITH {SLOTS} SELECT * FROM slots"

RESAMPLE_LOAD_GRID = f"""
WITH {UPSERT},
actual AS (SELECT zone_code, ts, value FROM upsert WHERE kind = 'actual_load'),
bounds AS (SELECT zone_code, min(ts) AS lo, max(ts) AS hi FROM actual GROUP BY zone_code),
grid AS (
  SELECT zone_code, g.ts FROM bounds,
    unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS g(ts)
)
SELECT g.zone_code, g.ts, a.value AS actual_load, a.zone_code IS NOT NULL AS observed
FROM grid g LEFT JOIN actual a USING (zone_code, ts)
"""

FORECAST_CUTOFF = f"""
WITH {ENERGY}
SELECT zone_code,
  max(ts) FILTER (WHERE actual_load IS NOT NULL) AS last_observed,
  min(ts) FILTER (WHERE actual_load IS NULL) AS first_missing,
  max(ts) FILTER (WHERE actual_load IS NOT NULL) + INTERVAL 15 MINUTE AS cutoff
FROM energy GROUP BY zone_code
"""

PERIOD_TOTALS = f"""
WITH {SLOTS},
monthly AS (
  SELECT e.zone_code, CAST(year(s.slot_local) AS INTEGER) AS year,
    CAST(month(s.slot_local) AS INTEGER) AS month,
    sum(e.actual_load) AS month_total, count(*) AS n_rows
  FROM energy e JOIN slots s USING (zone_code, ts)
  WHERE e.actual_load IS NOT NULL AND NOT isnan(e.actual_load) AND NOT isinf(e.actual_load)
  GROUP BY ALL
)
SELECT *, sum(month_total) OVER (PARTITION BY zone_code) AS zone_total FROM monthly
"""

SITE_ZONE_COVERAGE = """
WITH g AS (SELECT DISTINCT site_id FROM weather_grid),
h AS (SELECT DISTINCT site_id FROM weather_history),
zones AS (SELECT zone_code FROM load_zones UNION SELECT zone_code FROM weather_sites)
SELECT z.zone_code,
  z.zone_code IN (SELECT zone_code FROM load_zones) AS known,
  (SELECT count(*) FROM weather_sites s WHERE s.zone_code = z.zone_code) AS n_sites,
  (SELECT count(*) FROM weather_sites s WHERE s.zone_code = z.zone_code
     AND s.site_id IN (SELECT site_id FROM g)) AS n_with_grid,
  (SELECT count(*) FROM weather_sites s WHERE s.zone_code = z.zone_code
     AND s.site_id IN (SELECT site_id FROM h)) AS n_with_history
FROM zones z
UNION ALL
SELECT NULL, false, 0,
  (SELECT count(*) FROM g WHERE site_id NOT IN (SELECT site_id FROM weather_sites)),
  (SELECT count(*) FROM h WHERE site_id NOT IN (SELECT site_id FROM weather_sites))
WHERE EXISTS (SELECT 1 FROM (SELECT site_id FROM g UNION SELECT site_id FROM h) x
              WHERE x.site_id NOT IN (SELECT site_id FROM weather_sites))
"""

QUERIES = {
    "parse_history_times": PARSE_HISTORY_TIMES,
    "resume_range": RESUME_RANGE,
    "ingest_windows": INGEST_WINDOWS,
    "ingest_manifest": INGEST_MANIFEST,
    "pending_downloads": PENDING_DOWNLOADS,
    "decode_weather_rows": DECODE_WEATHER_ROWS,
    "nearest_cell_per_site": NEAREST_CELL_PER_SITE,
    "weather_grid_quality": WEATHER_GRID_QUALITY,
    "weather_vintage_ingest": WEATHER_VINTAGE_INGEST,
    "load_upsert_latest": LOAD_UPSERT_LATEST,
    "load_data_quality": LOAD_DATA_QUALITY,
    "energy_series_assembly": ENERGY_SERIES_ASSEMBLY,
    "wall_clock_slots": WALL_CLOCK_SLOTS,
    "resample_load_grid": RESAMPLE_LOAD_GRID,
    "forecast_cutoff": FORECAST_CUTOFF,
    "period_totals": PERIOD_TOTALS,
    "site_zone_coverage": SITE_ZONE_COVERAGE,
}
