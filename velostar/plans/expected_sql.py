"""Expected results as SQL (DuckDB dialect): what each query returns, written
independently of the DataFrame code and used by the tests to cross-check it.

Every statement reads the six source tables by name (cycle_hire,
cycle_hire_updates, cycle_stations, station_snapshots, uk_bank_holidays,
external_events) and assumes
a UTC session time zone. Rounded values use exact integer arithmetic, halves away
from zero, like the library.
"""

from __future__ import annotations


def _rr(num: str, den: str, digits: int = 1) -> str:
    """``num / den`` rounded half away from zero, for integer expressions."""
    s = 10**digits
    return (f"(CASE WHEN ({den}) IS NULL OR ({num}) IS NULL OR ({den}) = 0 THEN NULL "
            f"ELSE sign({num}) * sign({den}) * ((2 * abs({num}) * {s} + abs({den})) // (2 * abs({den}))) / {s}.0 END)")


def _hund(col: str) -> str:
    """Seconds to whole hundredths of a minute."""
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE sign({col}) * ((abs({col}) * 200 + 60) // 120) END)"


def _cents(col: str) -> str:
    """A 2 dp minutes column back to whole hundredths."""
    return f"CAST(round({col} * 100) AS BIGINT)"


def _tenths(col: str) -> str:
    return f"CAST(round({col} * 10) AS BIGINT)"


def _mean_1dp(cents: str) -> str:
    return _rr(f"sum({cents})", f"count({cents}) * 100")


def _date_key(col: str) -> str:
    return f"CAST(year({col}) * 10000 + month({col}) * 100 + day({col}) AS BIGINT)"


SEGMENT_CASE = """CASE
      WHEN dayofweek({ts}) IN (5, 6) AND hour({ts}) BETWEEN 0 AND 4 THEN 'nightlife'
      WHEN dayofweek({ts}) BETWEEN 1 AND 5 AND hour({ts}) BETWEEN 6 AND 9 THEN 'commute_am'
      WHEN dayofweek({ts}) BETWEEN 1 AND 5 AND hour({ts}) BETWEEN 16 AND 19 THEN 'commute_pm'
      WHEN dayofweek({ts}) IN (0, 6) AND hour({ts}) BETWEEN 9 AND 18 THEN 'leisure'
      WHEN hour({ts}) BETWEEN 0 AND 5 THEN 'night'
      ELSE 'daytime' END"""

BASE = f"""
name_map AS (
  SELECT station_name, resolved_id FROM (
    SELECT start_station_name AS station_name, start_station_id AS resolved_id,
           row_number() OVER (PARTITION BY start_station_name ORDER BY start_date, start_station_id) AS rn
    FROM cycle_hire WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL) x
  WHERE rn = 1),
stg AS (
  SELECT t.rental_id, t.bike_id,
    NULLIF(trim(t.bike_model, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS bike_model,
    t.start_date, t.end_date,
    COALESCE(t.start_station_id, m.resolved_id) AS start_station_id,
    t.start_station_name,
    (t.start_station_id IS NULL AND m.resolved_id IS NOT NULL) AS start_id_was_resolved,
    t.end_station_id, t.end_station_name,
    t.duration AS duration_sec,
    {_hund('t.duration')} / 100.0 AS duration_min,
    (t.duration IS NULL AND t.end_date IS NULL) AS is_incomplete_trip,
    COALESCE(t.duration <= 0, false) AS is_invalid_duration,
    COALESCE(t.end_date < t.start_date, false) AS is_end_before_start,
    (lower(t.end_station_name) LIKE '%workshop%') AS is_maintenance_trip,
    (t.duration > 86400 AND NOT (lower(COALESCE(t.end_station_name, '')) LIKE '%workshop%')) AS is_anomalous_duration,
    (t.end_station_id IS NULL AND t.end_station_name IS NOT NULL) AS is_missing_end_id,
    (t.end_station_id IS NULL AND t.end_station_name IS NULL AND t.end_date IS NOT NULL) AS is_ghost_end,
    (t.bike_id IS NULL) AS is_unknown_bike
  FROM cycle_hire t
  LEFT JOIN name_map m ON t.start_station_id IS NULL AND t.start_station_name = m.station_name),
stg_stations AS (
  SELECT id, name, installed, latitude, longitude, locked, bikes_count, docks_count,
    nbEmptyDocks AS empty_docks, temporary, terminal_name, install_date, removal_date,
    (docks_count = 0) AS has_capacity_error, (install_date IS NULL) AS install_date_unknown,
    (removal_date IS NOT NULL) AS is_removed, (NOT installed) AS is_not_installed
  FROM cycle_stations),
cal AS (
  SELECT CAST(d AS DATE) AS date FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2023-01-16', INTERVAL 1 DAY) r(d)),
dim_date AS (
  SELECT {_date_key('c.date')} AS date_id, c.date,
    CAST(year(c.date) AS BIGINT) AS year, CAST(month(c.date) AS BIGINT) AS month,
    strftime(c.date, '%B') AS month_name, strftime(c.date, '%b') AS month_abbr,
    CAST(day(c.date) AS BIGINT) AS day_of_month,
    CAST(dayofweek(c.date) + 1 AS BIGINT) AS day_of_week_num,
    strftime(c.date, '%A') AS day_of_week_name, strftime(c.date, '%a') AS day_of_week_abbr,
    dayofweek(c.date) IN (0, 6) AS is_weekend,
    CASE WHEN month(c.date) IN (12, 1, 2) THEN 'Winter' WHEN month(c.date) IN (3, 4, 5) THEN 'Spring'
         WHEN month(c.date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
    CAST(quarter(c.date) AS BIGINT) AS quarter,
    'Q' || CAST(quarter(c.date) AS VARCHAR) || ' ' || CAST(year(c.date) AS VARCHAR) AS quarter_label,
    h.holiday_date IS NOT NULL AS is_uk_bank_holiday,
    e.event_date IS NOT NULL AS is_disrupted_period,
    e.event_name AS disruption_name, e.event_type AS disruption_type,
    e.expected_impact AS disruption_impact,
    dayofweek(c.date) IN (5, 6) AS is_nightlife_day
  FROM cal c
  LEFT JOIN uk_bank_holidays h ON h.holiday_date = c.date
  LEFT JOIN external_events e ON e.event_date = c.date),
flows AS (
  SELECT station_id, CAST(sum(dep) AS BIGINT) AS total_departures, CAST(sum(arr) AS BIGINT) AS total_arrivals
  FROM (
    SELECT start_station_id AS station_id, 1 AS dep, 0 AS arr FROM cycle_hire
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_id <> end_station_id
    UNION ALL
    SELECT end_station_id, 0, 1 FROM cycle_hire
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_id <> end_station_id) u
  GROUP BY station_id),
station_flows AS (
  SELECT station_id, total_departures, total_arrivals, total_departures - total_arrivals AS net_outflow,
    100.0 * (total_departures - total_arrivals) / (total_departures + total_arrivals) AS imbalance_pct
  FROM flows),
dim_station AS (
  SELECT s.id AS station_id, s.name AS station_name, s.latitude, s.longitude, s.docks_count, s.bikes_count,
    s.empty_docks, s.installed, s.temporary, s.terminal_name, s.install_date, s.removal_date,
    s.has_capacity_error, s.install_date_unknown, s.is_removed, s.is_not_installed,
    COALESCE(f.total_departures, 0) AS total_departures, COALESCE(f.total_arrivals, 0) AS total_arrivals,
    COALESCE(f.net_outflow, 0) AS net_outflow, COALESCE(f.imbalance_pct, 0.0) AS imbalance_pct,
    abs(COALESCE(f.imbalance_pct, 0.0)) > 10 AS is_structural_imbalance,
    CASE WHEN COALESCE(f.net_outflow, 0) > 0 THEN 'source' WHEN COALESCE(f.net_outflow, 0) < 0 THEN 'sink'
         ELSE 'balanced' END AS flow_role
  FROM stg_stations s LEFT JOIN station_flows f ON f.station_id = s.id),
bike_base AS (
  SELECT bike_id, max(bike_model) AS mx, count(*) AS total_rentals,
    {_rr('sum(duration_sec)', '3600')} AS total_hours_ridden,
    {_mean_1dp(_cents('duration_min'))} AS avg_trip_min,
    min(start_date) AS first_seen, max(start_date) AS last_seen,
    CAST(count(*) FILTER (WHERE is_anomalous_duration) AS BIGINT) AS anomalous_trip_count
  FROM stg
  WHERE bike_id IS NOT NULL AND NOT is_maintenance_trip AND NOT is_incomplete_trip
    AND NOT is_invalid_duration AND NOT is_ghost_end
  GROUP BY bike_id),
dim_bike AS (
  SELECT bike_id, COALESCE(mx, 'Unknown') AS bike_model,
    CASE COALESCE(mx, 'Unknown') WHEN 'PBSC_EBIKE' THEN 'E-Bike' WHEN 'CLASSIC' THEN 'Classic' ELSE 'Unknown' END
      AS model_category,
    total_rentals, total_hours_ridden, avg_trip_min, first_seen, last_seen,
    CAST(date_diff('day', CAST(first_seen AS DATE), CAST(last_seen AS DATE)) AS BIGINT) AS active_lifespan_days,
    anomalous_trip_count,
    (total_rentals > 5000 OR total_hours_ridden > 2000) AS exceeds_retirement_threshold,
    {_rr('total_rentals', "date_diff('day', CAST(first_seen AS DATE), CAST(last_seen AS DATE))")}
      AS avg_rentals_per_day
  FROM bike_base),
fact AS (
  SELECT s.rental_id, s.bike_id, s.start_station_id, s.end_station_id, {_date_key('s.start_date')} AS date_id,
    s.start_date, s.end_date, s.start_station_name, s.end_station_name, s.duration_sec, s.duration_min,
    (s.start_station_id = s.end_station_id) AS is_round_trip,
    {SEGMENT_CASE.format(ts='s.start_date')} AS trip_segment,
    s.is_anomalous_duration, s.is_missing_end_id, s.is_unknown_bike, s.start_id_was_resolved, s.bike_model,
    d.is_weekend, d.is_uk_bank_holiday, d.is_disrupted_period, d.disruption_type, d.season
  FROM stg s LEFT JOIN dim_date d ON d.date_id = {_date_key('s.start_date')}
  WHERE NOT s.is_invalid_duration AND NOT s.is_end_before_start AND NOT s.is_incomplete_trip
    AND NOT s.is_maintenance_trip AND NOT s.is_ghost_end),
demand_src AS (
  SELECT *, CAST(hour(start_date) AS BIGINT) AS hr FROM fact
  WHERE NOT is_anomalous_duration AND NOT is_round_trip),
dep AS (
  SELECT start_station_id AS id, start_station_name AS nm, hr, is_weekend AS wk, count(*) AS departures
  FROM demand_src WHERE start_station_id IS NOT NULL GROUP BY ALL),
arr AS (
  SELECT end_station_id AS id, end_station_name AS nm, hr, is_weekend AS wk, count(*) AS arrivals
  FROM demand_src WHERE end_station_id IS NOT NULL GROUP BY ALL),
demand AS (
  SELECT COALESCE(dep.id, arr.id) AS station_id, COALESCE(dep.nm, arr.nm) AS station_name,
    COALESCE(dep.hr, arr.hr) AS hour_of_day, COALESCE(dep.wk, arr.wk) AS is_weekend,
    CASE WHEN COALESCE(dep.wk, arr.wk) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
    CAST(COALESCE(departures, 0) AS BIGINT) AS departures, CAST(COALESCE(arrivals, 0) AS BIGINT) AS arrivals,
    CAST(COALESCE(departures, 0) - COALESCE(arrivals, 0) AS BIGINT) AS net_flow,
    100.0 * (COALESCE(departures, 0) - COALESCE(arrivals, 0)) / (COALESCE(departures, 0) + COALESCE(arrivals, 0))
      AS hourly_imbalance_pct,
    ds.is_structural_imbalance, ds.flow_role, ds.latitude, ds.longitude, ds.docks_count
  FROM dep FULL OUTER JOIN arr ON dep.id = arr.id AND dep.hr = arr.hr AND dep.wk = arr.wk
  LEFT JOIN dim_station ds ON ds.station_id = COALESCE(dep.id, arr.id)
  WHERE NOT COALESCE(ds.has_capacity_error, false)),
kpi AS (
  SELECT date_trunc('month', start_date) AS month_start,
    CAST(year(date_trunc('month', start_date)) AS BIGINT) AS year,
    CAST(month(date_trunc('month', start_date)) AS BIGINT) AS month, season,
    count(*) AS total_rentals,
    count(*) FILTER (WHERE trip_segment = 'commute_am') AS commute_am_rentals,
    count(*) FILTER (WHERE trip_segment = 'commute_pm') AS commute_pm_rentals,
    count(*) FILTER (WHERE trip_segment = 'leisure') AS leisure_rentals,
    count(*) FILTER (WHERE trip_segment = 'nightlife') AS nightlife_rentals,
    count(*) FILTER (WHERE trip_segment = 'night') AS night_rentals,
    count(*) FILTER (WHERE trip_segment = 'daytime') AS daytime_rentals,
    count(*) FILTER (WHERE is_round_trip) AS round_trips,
    count(*) FILTER (WHERE is_anomalous_duration) AS anomalous_trips,
    {_mean_1dp(_cents('duration_min'))} AS avg_duration_min,
    {_rr('quantile_disc(' + _cents('duration_min') + ', 0.5)', '100')} AS median_duration_min,
    count(DISTINCT start_station_id) AS active_start_stations,
    count(DISTINCT end_station_id) AS active_end_stations,
    count(DISTINCT bike_id) AS unique_bikes,
    bool_or(is_disrupted_period) AS is_disrupted_month,
    max(disruption_type) AS disruption_type
  FROM fact GROUP BY 1, 2, 3, 4),
trends AS (
  SELECT k.*,
    lag(total_rentals) OVER w AS prev_month_rentals,
    lag(avg_duration_min) OVER w AS prev_month_avg_min,
    {_rr('(total_rentals - lag(total_rentals) OVER w) * 100', 'lag(total_rentals) OVER w')} AS mom_rental_change_pct,
    {_rr('(' + _tenths('avg_duration_min') + ' - ' + _tenths('lag(avg_duration_min) OVER w') + ') * 100',
         _tenths('lag(avg_duration_min) OVER w'))} AS mom_duration_change_pct,
    CASE WHEN lag(avg_duration_min) OVER w = 0 THEN NULL
         ELSE abs({_tenths('avg_duration_min')} - {_tenths('lag(avg_duration_min) OVER w')}) * 100
              > 15 * {_tenths('lag(avg_duration_min) OVER w')} END AS duration_anomaly_flag
  FROM kpi k
  WINDOW w AS (ORDER BY month_start, season NULLS LAST)),
routes AS (
  SELECT r.start_station_id, r.start_station_name, r.end_station_id, r.end_station_name, r.trip_segment,
    r.trip_count, r.avg_duration_min, r.median_duration_min, r.summer_trips, r.winter_trips, r.weekend_trips,
    s.latitude AS start_lat, s.longitude AS start_lon, e.latitude AS end_lat, e.longitude AS end_lon,
    CASE WHEN s.latitude IS NULL OR s.longitude IS NULL OR e.latitude IS NULL OR e.longitude IS NULL THEN NULL
      ELSE round(111.045 * degrees(acos(least(1.0,
        cos(radians(s.latitude)) * cos(radians(e.latitude)) * cos(radians(e.longitude) - radians(s.longitude))
        + sin(radians(s.latitude)) * sin(radians(e.latitude))))), 2) END AS straight_line_km
  FROM (
    SELECT start_station_id, start_station_name, end_station_id, end_station_name, trip_segment,
      count(*) AS trip_count,
      {_mean_1dp(_cents('duration_min'))} AS avg_duration_min,
      {_rr('quantile_disc(' + _cents('duration_min') + ', 0.5)', '100')} AS median_duration_min,
      count(*) FILTER (WHERE season = 'Summer') AS summer_trips,
      count(*) FILTER (WHERE season = 'Winter') AS winter_trips,
      count(*) FILTER (WHERE is_weekend) AS weekend_trips
    FROM fact
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
      AND NOT is_round_trip AND NOT is_missing_end_id AND NOT is_anomalous_duration
    GROUP BY ALL) r
  LEFT JOIN dim_station s ON s.station_id = r.start_station_id
  LEFT JOIN dim_station e ON e.station_id = r.end_station_id),
nightlife AS (
  SELECT n.*, CASE WHEN n.day_of_week = 6 THEN 'Friday Night' ELSE 'Saturday Night' END AS night_label,
    ds.latitude, ds.longitude, ds.docks_count, ds.is_structural_imbalance
  FROM (
    SELECT start_station_id AS station_id, start_station_name AS station_name,
      CAST(hour(start_date) AS BIGINT) AS hour_of_day, CAST(dayofweek(start_date) + 1 AS BIGINT) AS day_of_week,
      season, count(*) AS departures, {_mean_1dp(_cents('duration_min'))} AS avg_duration_min,
      count(*) FILTER (WHERE is_round_trip) AS round_trips
    FROM fact WHERE trip_segment = 'nightlife' AND start_station_id IS NOT NULL GROUP BY ALL) n
  LEFT JOIN dim_station ds ON ds.station_id = n.station_id),
workshop_bikes AS (
  SELECT DISTINCT bike_id FROM stg WHERE is_maintenance_trip AND bike_id IS NOT NULL),
util AS (
  SELECT u.bike_id, u.total_rentals, u.total_hours_ridden, u.avg_trip_min, u.first_rental, u.last_rental,
    u.active_lifespan_days, u.anomalous_rentals, (w.bike_id IS NOT NULL) AS has_workshop_record,
    b.bike_model, b.model_category, b.exceeds_retirement_threshold,
    {_rr('u.total_rentals', 'u.active_lifespan_days')} AS avg_rentals_per_day,
    (b.exceeds_retirement_threshold AND NOT (w.bike_id IS NOT NULL)) AS is_high_risk_no_maintenance
  FROM (
    SELECT bike_id, count(*) AS total_rentals,
      {_rr('sum(' + _cents('duration_min') + ')', '6000')} AS total_hours_ridden,
      {_mean_1dp(_cents('duration_min'))} AS avg_trip_min,
      min(start_date) AS first_rental, max(start_date) AS last_rental,
      CAST(date_diff('day', CAST(min(start_date) AS DATE), CAST(max(start_date) AS DATE)) AS BIGINT)
        AS active_lifespan_days,
      count(*) FILTER (WHERE is_anomalous_duration) AS anomalous_rentals
    FROM fact WHERE bike_id IS NOT NULL GROUP BY bike_id) u
  LEFT JOIN workshop_bikes w ON w.bike_id = u.bike_id
  LEFT JOIN dim_bike b ON b.bike_id = u.bike_id),
bikes AS (
  SELECT bike_id, total_rentals, total_hours_ridden, avg_rentals_per_day, active_lifespan_days,
    has_workshop_record, exceeds_retirement_threshold, is_high_risk_no_maintenance, model_category
  FROM util WHERE bike_id IS NOT NULL),
maint AS (
  SELECT rental_id, bike_id, start_date, end_date, start_station_name, end_station_name, duration_sec,
    {_rr('duration_sec', '3600')} AS duration_hours, {_rr('duration_sec', '86400')} AS duration_days,
    CASE WHEN lower(end_station_name) LIKE '%clapham%' THEN 'Clapham Workshop'
         WHEN lower(end_station_name) LIKE '%penton%' THEN 'Penton Workshop'
         WHEN lower(end_station_name) LIKE '%electrical%' THEN 'Electrical Workshop'
         ELSE 'Other Workshop' END AS workshop_name,
    CASE WHEN duration_sec > 2592000 THEN 'long_term_30d+' WHEN duration_sec > 604800 THEN 'medium_term_7d+'
         WHEN duration_sec > 86400 THEN 'short_term_1d+' ELSE 'same_day' END AS maintenance_duration_bucket
  FROM stg WHERE is_maintenance_trip),
series AS (
  SELECT strftime(month_start, '%Y-%m') AS month, month_start, year, month AS month_num, total_rentals,
    avg_duration_min, is_disrupted_month, disruption_type, duration_anomaly_flag, mom_rental_change_pct, season
  FROM trends),
daily AS (
  SELECT d.date, CAST(COALESCE(c.n, 0) AS BIGINT) AS rentals, d.is_weekend, d.is_uk_bank_holiday,
    d.is_disrupted_period
  FROM (SELECT date, date_id, first(is_weekend) AS is_weekend, bool_or(is_uk_bank_holiday) AS is_uk_bank_holiday,
               bool_or(is_disrupted_period) AS is_disrupted_period FROM dim_date GROUP BY date, date_id) d
  LEFT JOIN (SELECT date_id, count(*) AS n FROM fact GROUP BY date_id) c ON c.date_id = d.date_id),
one_way AS (
  SELECT * FROM fact WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND NOT is_round_trip)
"""

FINAL = {
    "stage_hires": "SELECT * FROM stg",
    "station_name_map": "SELECT * FROM name_map",
    "stage_stations": "SELECT * FROM stg_stations",
    "build_dim_date": "SELECT * FROM dim_date",
    "station_flows": "SELECT * FROM station_flows",
    "build_dim_station": "SELECT * FROM dim_station",
    "build_dim_bike": "SELECT * FROM dim_bike",
    "build_fact_rentals": "SELECT * FROM fact",
    "build_station_demand": "SELECT * FROM demand",
    "build_monthly_trends": "SELECT * FROM trends",
    "build_route_volume": "SELECT * FROM routes",
    "build_nightlife_demand": """SELECT station_id, station_name, hour_of_day, day_of_week, night_label, season,
        departures, avg_duration_min, round_trips, latitude, longitude, docks_count, is_structural_imbalance
        FROM nightlife""",
    "nightlife_routes": f"""SELECT start_station_name, end_station_name, count(*) AS trip_count,
        {_mean_1dp(_cents('duration_min'))} AS avg_duration_min
        FROM one_way WHERE trip_segment = 'nightlife' GROUP BY ALL""",
    "build_bike_utilisation": "SELECT * FROM util",
    "build_maintenance_trips": "SELECT * FROM maint",
    "hourly_demand": """SELECT hour_of_day, day_type, CAST(sum(departures) AS BIGINT) AS total_departures
        FROM demand GROUP BY ALL ORDER BY 1, 2""",
    "hourly_demand_pivot": """SELECT hour_of_day,
        CAST(sum(departures) FILTER (WHERE day_type = 'Weekday') AS BIGINT) AS Weekday,
        CAST(sum(departures) FILTER (WHERE day_type = 'Weekend') AS BIGINT) AS Weekend
        FROM demand GROUP BY 1 ORDER BY 1""",
    "segment_share": f"""SELECT trip_segment, count(*) AS trip_count,
        {_rr('count(*) * 100', 'sum(count(*)) OVER ()')} AS pct FROM fact GROUP BY 1 ORDER BY 2 DESC, 1""",
    "top_imbalanced_stations": f"""SELECT station_id, station_name, total_departures, total_arrivals, net_outflow,
        COALESCE({_rr('net_outflow * 100', 'total_departures + total_arrivals')}, 0.0) AS imbalance_pct, flow_role
        FROM dim_station WHERE is_structural_imbalance AND NOT has_capacity_error
        ORDER BY abs(net_outflow) DESC, station_id LIMIT 15""",
    "redistribution_priority": f"""SELECT station_id, station_name, total_departures, total_arrivals, net_outflow,
        COALESCE({_rr('net_outflow * 100', 'total_departures + total_arrivals')}, 0.0) AS imbalance_pct, flow_role,
        docks_count, CASE flow_role WHEN 'source' THEN 'Restock daily (bikes leave)'
                                    WHEN 'sink' THEN 'Empty daily (bikes pile up)' END AS redistribution_action
        FROM dim_station WHERE is_structural_imbalance AND NOT has_capacity_error
        ORDER BY abs(net_outflow) DESC, station_id""",
    "station_flow_extract": f"""SELECT station_id, station_name, latitude, longitude, total_departures,
        total_arrivals, net_outflow,
        COALESCE({_rr('net_outflow * 100', 'total_departures + total_arrivals')}, 0.0) AS imbalance_pct,
        flow_role, docks_count FROM dim_station WHERE latitude IS NOT NULL AND longitude IS NOT NULL""",
    "monthly_series": """SELECT month, month_start, year, month_num, total_rentals, avg_duration_min,
        is_disrupted_month, disruption_type, duration_anomaly_flag, mom_rental_change_pct
        FROM series ORDER BY month_start, season NULLS LAST""",
    "rolling_bands": """SELECT month_start, season, total_rentals,
        CASE WHEN count(*) OVER w >= 6 THEN avg(total_rentals) OVER w END AS rolling_mean,
        CASE WHEN count(*) OVER w >= 6 THEN stddev_samp(total_rentals) OVER w END AS rolling_std,
        CASE WHEN count(*) OVER w >= 6 THEN avg(total_rentals) OVER w + 3 * stddev_samp(total_rentals) OVER w END
          AS upper_3sigma,
        CASE WHEN count(*) OVER w >= 6 THEN avg(total_rentals) OVER w - 3 * stddev_samp(total_rentals) OVER w END
          AS lower_3sigma
        FROM trends WINDOW w AS (ORDER BY month_start, season NULLS LAST ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
        ORDER BY month_start, season NULLS LAST""",
    "disrupted_months": """SELECT month, month_start, total_rentals, COALESCE(disruption_type, 'Disruption') AS label
        FROM series WHERE is_disrupted_month ORDER BY month_start, season NULLS LAST""",
    "duration_alert_months": """SELECT month, month_start, avg_duration_min, total_rentals
        FROM series WHERE duration_anomaly_flag ORDER BY month_start, season NULLS LAST""",
    "annual_kpis": f"""SELECT year, CAST(sum(total_rentals) AS BIGINT) AS total_rentals,
        {_rr('sum(' + _tenths('avg_duration_min') + ')', 'count(avg_duration_min) * 10')} AS avg_duration_min,
        CAST(sum(unique_bikes) AS BIGINT) AS unique_bikes FROM trends GROUP BY year ORDER BY year""",
    "night_by_weekday": f"""SELECT strftime(start_date, '%A') AS day_name,
        CAST(dayofweek(start_date) + 1 AS BIGINT) AS dow_num,
        count(*) FILTER (WHERE hour(start_date) = 0) AS midnight_rentals,
        count(*) FILTER (WHERE hour(start_date) = 2) AS twoam_rentals,
        {_rr('sum(' + _cents('duration_min') + ') FILTER (WHERE hour(start_date) <= 4)',
             'count(duration_min) FILTER (WHERE hour(start_date) <= 4) * 100')} AS avg_nighttime_min
        FROM fact GROUP BY 1, 2 ORDER BY 2""",
    "top_nightlife_stations": f"""SELECT *, CAST(row_number() OVER (ORDER BY total_nightlife_departures DESC,
            station_name NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS BIGINT) AS rank,
          total_nightlife_departures / max(total_nightlife_departures) OVER () AS share_of_max
        FROM (SELECT station_name, latitude, longitude, CAST(sum(departures) AS BIGINT) AS total_nightlife_departures,
              {_rr('sum(' + _tenths('avg_duration_min') + ')', 'count(avg_duration_min) * 10')} AS avg_duration_min
              FROM nightlife WHERE station_name IS NOT NULL GROUP BY ALL
              ORDER BY total_nightlife_departures DESC, station_name NULLS LAST, latitude NULLS LAST,
                       longitude NULLS LAST LIMIT 15) t ORDER BY rank""",
    "segment_duration": f"""SELECT *, avg(avg_min) OVER () AS overall_mean_min FROM (
        SELECT trip_segment, {_mean_1dp(_cents('duration_min'))} AS avg_min, count(*) AS trips
        FROM fact WHERE NOT is_anomalous_duration GROUP BY 1) t ORDER BY avg_min DESC, trip_segment""",
    "bike_extract": "SELECT * FROM bikes",
    "fleet_risk_summary": """SELECT count(*) AS bikes,
        count(*) FILTER (WHERE exceeds_retirement_threshold) AS over_threshold,
        count(*) FILTER (WHERE is_high_risk_no_maintenance) AS high_risk FROM bikes""",
    "top_bikes": """SELECT bike_id, total_rentals, total_hours_ridden, avg_rentals_per_day, active_lifespan_days,
        has_workshop_record, is_high_risk_no_maintenance FROM bikes ORDER BY total_rentals DESC, bike_id LIMIT 15""",
    "bike_risk_tiers": """SELECT bike_id, total_rentals, total_hours_ridden,
        CASE WHEN COALESCE(is_high_risk_no_maintenance, false) THEN 'High Risk'
             WHEN COALESCE(exceeds_retirement_threshold, false) THEN 'Over Threshold' ELSE 'Safe' END AS risk_tier
        FROM bikes""",
    "risk_register": """SELECT bike_id, total_rentals, total_hours_ridden, avg_rentals_per_day, active_lifespan_days,
        has_workshop_record,
        CASE WHEN COALESCE(is_high_risk_no_maintenance, false) THEN 'High Risk'
             WHEN COALESCE(exceeds_retirement_threshold, false) THEN 'Over Threshold' ELSE 'Safe' END AS risk_tier
        FROM bikes ORDER BY total_rentals DESC NULLS LAST, bike_id LIMIT 50""",
    "maintenance_summary": f"""SELECT workshop_name, maintenance_duration_bucket, count(*) AS trips,
        {_rr('sum(' + _tenths('duration_hours') + ')', 'count(duration_hours) * 10')} AS avg_hours,
        max(duration_days) AS max_days FROM maint GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2""",
    "maintenance_pivot": """SELECT workshop_name,
        CAST(count(*) FILTER (WHERE maintenance_duration_bucket = 'same_day') AS BIGINT) AS "same_day",
        CAST(count(*) FILTER (WHERE maintenance_duration_bucket = 'short_term_1d+') AS BIGINT) AS "short_term_1d+",
        CAST(count(*) FILTER (WHERE maintenance_duration_bucket = 'medium_term_7d+') AS BIGINT) AS "medium_term_7d+",
        CAST(count(*) FILTER (WHERE maintenance_duration_bucket = 'long_term_30d+') AS BIGINT) AS "long_term_30d+"
        FROM maint GROUP BY 1 ORDER BY 1""",
    "station_monthly_flow": """SELECT station_id, month_start, CAST(sum(dep) AS BIGINT) AS departures,
        CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(dep) - sum(arr) AS BIGINT) AS net_flow,
        100.0 * (sum(dep) - sum(arr)) / (sum(dep) + sum(arr)) AS imbalance_pct
        FROM (SELECT start_station_id AS station_id, CAST(date_trunc('month', start_date) AS DATE) AS month_start,
                     1 AS dep, 0 AS arr FROM fact WHERE start_station_id IS NOT NULL
              UNION ALL SELECT end_station_id, CAST(date_trunc('month', end_date) AS DATE), 0, 1 FROM fact
              WHERE end_station_id IS NOT NULL AND end_date IS NOT NULL) u
        GROUP BY 1, 2""",
    "relocation_flows": """WITH b AS (SELECT DISTINCT rental_id, bike_id, start_date, end_date, start_station_id, end_station_id
              FROM fact WHERE bike_id IS NOT NULL),
        p AS (SELECT start_date, start_station_id, lag(rental_id) OVER w AS prev_id,
                     lag(end_station_id) OVER w AS prev_end
              FROM b WINDOW w AS (PARTITION BY bike_id ORDER BY start_date NULLS FIRST, rental_id NULLS FIRST,
                                  end_date NULLS FIRST, end_station_id NULLS FIRST))
        SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, prev_end AS from_station_id,
          start_station_id AS to_station_id, count(*) AS relocations
        FROM p WHERE prev_id IS NOT NULL AND prev_end IS NOT NULL AND start_station_id IS NOT NULL
          AND prev_end <> start_station_id
        GROUP BY 1, 2, 3""",
    "check_maintenance_count": """SELECT count(*) AS maintenance_count FROM maint HAVING count(*) > 2000""",
    "check_time_order": """SELECT rental_id FROM fact WHERE end_date IS NOT NULL AND end_date < start_date""",
    "fact_rule_violations": """SELECT rental_id, 'invalid_duration' AS violation FROM fact WHERE duration_sec <= 0
        UNION ALL SELECT rental_id, 'incomplete_trip' FROM fact WHERE start_date IS NOT NULL AND end_date IS NULL
        UNION ALL SELECT rental_id, 'ghost_end' FROM fact
          WHERE end_date IS NOT NULL AND end_station_id IS NULL AND end_station_name IS NULL""",
    "zero_dock_demand_stations": """SELECT station_id FROM demand
        WHERE docks_count = 0 AND departures + arrivals > 0""",
    "hire_quality_by_month": """SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, count(*) AS rows,
        count(*) FILTER (WHERE is_incomplete_trip) AS incomplete_trips,
        count(*) FILTER (WHERE is_invalid_duration) AS invalid_durations,
        count(*) FILTER (WHERE is_end_before_start) AS end_before_start,
        count(*) FILTER (WHERE is_maintenance_trip) AS maintenance_trips,
        count(*) FILTER (WHERE is_maintenance_trip IS NULL) AS maintenance_unknown,
        count(*) FILTER (WHERE is_anomalous_duration) AS anomalous_durations,
        count(*) FILTER (WHERE is_missing_end_id) AS missing_end_ids,
        count(*) FILTER (WHERE is_ghost_end) AS ghost_ends,
        count(*) FILTER (WHERE is_unknown_bike) AS unknown_bikes,
        count(*) FILTER (WHERE start_id_was_resolved) AS resolved_starts,
        count(*) FILTER (WHERE start_station_id IS NULL) AS unresolved_starts
        FROM stg GROUP BY 1 ORDER BY 1""",
    "unresolved_start_names": """SELECT start_station_name, count(*) AS rows, min(start_date) AS first_start,
        max(start_date) AS last_start FROM stg WHERE start_station_id IS NULL GROUP BY 1
        ORDER BY rows DESC, start_station_name NULLS LAST""",
    "station_name_history": """SELECT station_id, station_name, sightings, first_seen, last_seen,
        count(*) OVER (PARTITION BY station_id) AS names_for_id FROM (
          SELECT station_id, station_name, count(*) AS sightings, min(start_date) AS first_seen,
                 max(start_date) AS last_seen FROM (
            SELECT start_station_id AS station_id, start_station_name AS station_name, start_date FROM cycle_hire
            UNION ALL SELECT end_station_id, end_station_name, start_date FROM cycle_hire) s
          WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY 1, 2) t""",
    "hourly_week_heatmap": f"""SELECT g.d AS day_of_week, g.h AS hour_of_day, CAST(COALESCE(c.n, 0) AS BIGINT) AS rentals,
        CASE WHEN g.d IN (6, 7) AND g.h BETWEEN 0 AND 4 THEN 'nightlife'
             WHEN g.d BETWEEN 2 AND 6 AND g.h BETWEEN 6 AND 9 THEN 'commute_am'
             WHEN g.d BETWEEN 2 AND 6 AND g.h BETWEEN 16 AND 19 THEN 'commute_pm'
             WHEN g.d IN (1, 7) AND g.h BETWEEN 9 AND 18 THEN 'leisure'
             WHEN g.h BETWEEN 0 AND 5 THEN 'night' ELSE 'daytime' END AS trip_segment
        FROM (SELECT CAST(d AS BIGINT) AS d, CAST(h AS BIGINT) AS h FROM range(1, 8) a(d), range(0, 24) b(h)) g
        LEFT JOIN (SELECT dayofweek(start_date) + 1 AS d, hour(start_date) AS h, count(*) AS n FROM fact GROUP BY 1, 2) c
          ON c.d = g.d AND c.h = g.h ORDER BY 1, 2""",
    "daily_rentals": """SELECT *, avg(rentals) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
        AS rolling_7d_mean FROM daily ORDER BY date""",
    "disruption_impact": """WITH base AS (
          SELECT year(date) AS y, month(date) AS m, dayofweek(date) AS dw, avg(rentals) AS base FROM daily
          WHERE NOT is_disrupted_period AND NOT is_uk_bank_holiday GROUP BY ALL),
        typed AS (SELECT DISTINCT date, disruption_type FROM dim_date WHERE disruption_type IS NOT NULL)
        SELECT t.disruption_type, count(*) AS days, avg(d.rentals) AS mean_rentals, avg(b.base) AS mean_baseline,
          100 * (avg(d.rentals) - avg(b.base)) / avg(b.base) AS impact_pct
        FROM typed t JOIN daily d ON d.date = t.date
        JOIN base b ON b.y = year(t.date) AND b.m = month(t.date) AND b.dw = dayofweek(t.date)
        GROUP BY 1 ORDER BY 1""",
    "holiday_demand_compare": """SELECT CASE WHEN is_uk_bank_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend'
        ELSE 'weekday' END AS day_class, count(*) AS days, CAST(sum(rentals) AS BIGINT) AS total_rentals,
        sum(rentals) / count(*) AS mean_daily_rentals FROM daily GROUP BY 1 ORDER BY 1""",
    "yoy_monthly_change": f"""WITH m AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start,
          count(*) AS rentals FROM fact GROUP BY 1)
        SELECT a.month_start, a.rentals, b.rentals AS prev_year_rentals,
          {_rr('(a.rentals - b.rentals) * 100', 'b.rentals')} AS yoy_change_pct
        FROM m a LEFT JOIN m b ON b.month_start = a.month_start - INTERVAL 1 YEAR ORDER BY 1""",
    "top_destinations_per_station": """SELECT start_station_id, rank, end_station_id, trips, share FROM (
        SELECT start_station_id, end_station_id, count(*) AS trips,
          CAST(row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, end_station_id) AS BIGINT)
            AS rank,
          count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) AS share
        FROM one_way GROUP BY 1, 2) t WHERE rank <= 5 ORDER BY 1, 2""",
    "route_asymmetry": """SELECT least(start_station_id, end_station_id) AS station_a,
        greatest(start_station_id, end_station_id) AS station_b,
        count(*) FILTER (WHERE start_station_id < end_station_id) AS a_to_b,
        count(*) FILTER (WHERE start_station_id > end_station_id) AS b_to_a,
        count(*) AS total_trips,
        (count(*) FILTER (WHERE start_station_id < end_station_id)
          - count(*) FILTER (WHERE start_station_id > end_station_id)) / count(*) AS asymmetry
        FROM one_way GROUP BY 1, 2""",
    "station_daily_net_flow": """SELECT m.station_id, m.date, m.departures, m.arrivals,
        m.departures - m.arrivals AS net_flow, ds.docks_count,
        abs(m.departures - m.arrivals) > ds.docks_count AS exceeds_docks
        FROM (SELECT station_id, date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
              FROM (SELECT start_station_id AS station_id, CAST(start_date AS DATE) AS date, 1 AS dep, 0 AS arr
                    FROM fact WHERE start_station_id IS NOT NULL
                    UNION ALL SELECT end_station_id, CAST(end_date AS DATE), 0, 1 FROM fact
                    WHERE end_station_id IS NOT NULL AND end_date IS NOT NULL) u GROUP BY 1, 2) m
        LEFT JOIN dim_station ds ON ds.station_id = m.station_id""",
    "commute_corridors": """SELECT CAST(row_number() OVER (ORDER BY total_trips DESC, start_station_id, end_station_id)
          AS BIGINT) AS rank, * FROM (
        SELECT start_station_id, end_station_id,
          CAST(COALESCE(sum(trip_count) FILTER (WHERE trip_segment = 'commute_am'), 0) AS BIGINT) AS am_trips,
          CAST(COALESCE(sum(trip_count) FILTER (WHERE trip_segment = 'commute_pm'), 0) AS BIGINT) AS pm_trips,
          CAST(sum(trip_count) AS BIGINT) AS total_trips
        FROM routes WHERE trip_segment IN ('commute_am', 'commute_pm') GROUP BY 1, 2) t
        ORDER BY rank LIMIT 20""",
    "model_mix_by_month": """SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, bike_model,
        count(*) AS rentals,
        count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', start_date) AS DATE)) AS share
        FROM stg WHERE bike_model IS NOT NULL GROUP BY 1, 2""",
    "station_activity_span": """SELECT ds.station_id, CAST(COALESCE(a.n, 0) AS BIGINT) AS departures,
        a.first_departure, a.last_departure, CAST(COALESCE(a.days, 0) AS BIGINT) AS active_days, ds.removal_date,
        CASE WHEN ds.removal_date IS NULL THEN NULL ELSE CAST(COALESCE(a.after_n, 0) AS BIGINT) END
          AS rentals_after_removal
        FROM dim_station ds LEFT JOIN (
          SELECT f.start_station_id, count(*) AS n, min(f.start_date) AS first_departure,
            max(f.start_date) AS last_departure, count(DISTINCT CAST(f.start_date AS DATE)) AS days,
            count(*) FILTER (WHERE CAST(f.start_date AS DATE) > s.removal_date) AS after_n
          FROM fact f LEFT JOIN dim_station s ON s.station_id = f.start_station_id
          WHERE f.start_station_id IS NOT NULL GROUP BY 1) a ON a.start_station_id = ds.station_id""",
    "duplicate_rental_report": """WITH u AS (
          SELECT *, 1 AS r, 0 AS p FROM (SELECT rental_id, duration, duration_ms, bike_id, bike_model, end_date,
            end_station_id, end_station_name, start_date, start_station_id, start_station_name,
            end_station_logical_terminal, start_station_logical_terminal, end_station_priority_id FROM cycle_hire)
          UNION ALL
          SELECT *, 0, 1 FROM (SELECT rental_id, duration, duration_ms, bike_id, bike_model, end_date,
            end_station_id, end_station_name, start_date, start_station_id, start_station_name,
            end_station_logical_terminal, start_station_logical_terminal, end_station_priority_id
            FROM cycle_hire_updates))
        SELECT rental_id, CAST(sum(r) AS BIGINT) AS in_raw, CAST(sum(p) AS BIGINT) AS in_updates,
          count(DISTINCT (duration, duration_ms, bike_id, bike_model, end_date, end_station_id, end_station_name,
            start_date, start_station_id, start_station_name, end_station_logical_terminal,
            start_station_logical_terminal, end_station_priority_id)) AS versions
        FROM u GROUP BY rental_id HAVING count(*) > 1""",
    "late_delivery_report": """WITH mark AS (SELECT date_trunc('month', max(start_date)) AS m FROM cycle_hire),
        late AS (SELECT u.rental_id, CAST(date_trunc('month', u.start_date) AS DATE) AS start_month
                 FROM cycle_hire_updates u, mark WHERE u.start_date < mark.m),
        known AS (SELECT DISTINCT rental_id FROM cycle_hire)
        SELECT start_month, count(*) AS late_rows,
          count(*) FILTER (WHERE k.rental_id IS NULL) AS new_rentals,
          count(*) FILTER (WHERE k.rental_id IS NOT NULL) AS resent_rentals
        FROM late l LEFT JOIN known k ON k.rental_id = l.rental_id GROUP BY 1 ORDER BY 1""",
    "current_hires": """WITH u AS (
          SELECT *, CAST(0 AS BIGINT) AS load_batch FROM cycle_hire
          UNION ALL SELECT * EXCLUDE (loaded_at) FROM cycle_hire_updates)
        SELECT DISTINCT ON (rental_id) * FROM u ORDER BY rental_id, load_batch DESC""",
}

_CURRENT = """SELECT * EXCLUDE (load_batch) FROM (
      SELECT DISTINCT ON (rental_id) * FROM (
        SELECT *, CAST(0 AS BIGINT) AS load_batch FROM cycle_hire
        UNION ALL SELECT * EXCLUDE (loaded_at) FROM cycle_hire_updates) ORDER BY rental_id, load_batch DESC)"""

FINAL["apply_later_deliveries"] = f"""WITH delivered AS ({_CURRENT}),
        later AS (WITH cycle_hire AS (SELECT * FROM delivered), {BASE} SELECT * FROM fact),
        b AS (SELECT DISTINCT CAST(date_trunc('month', start_date) AS DATE) AS start_month, * FROM fact),
        a AS (SELECT DISTINCT CAST(date_trunc('month', start_date) AS DATE) AS start_month, * FROM later),
        differ AS (SELECT DISTINCT start_month, rental_id, true AS d
                   FROM ((SELECT * FROM b EXCEPT SELECT * FROM a) UNION ALL (SELECT * FROM a EXCEPT SELECT * FROM b))),
        pairs AS (SELECT start_month, rental_id, x.r IS NOT NULL AS was, y.r IS NOT NULL AS is_now
                  FROM (SELECT DISTINCT start_month, rental_id, 1 AS r FROM b) x
                  FULL JOIN (SELECT DISTINCT start_month, rental_id, 1 AS r FROM a) y USING (start_month, rental_id))
        SELECT start_month, count(*) FILTER (WHERE was) AS rentals_before, count(*) FILTER (WHERE is_now) AS rentals_after,
          count(*) FILTER (WHERE NOT was) AS added, count(*) FILTER (WHERE NOT is_now) AS withdrawn,
          count(*) FILTER (WHERE was AND is_now AND d) AS changed
        FROM pairs LEFT JOIN differ USING (start_month, rental_id) GROUP BY 1"""

_SNAPS = "snaps AS (SELECT DISTINCT * FROM station_snapshots)"

FINAL |= {
    "build_station_history": f"""WITH {_SNAPS},
        filled AS (SELECT station_id, snapshot_at, last_value(docks_count IGNORE NULLS) OVER w AS docks_count,
                     last_value(installed IGNORE NULLS) OVER w AS installed
                   FROM snaps WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_at)),
        marked AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND docks_count IS NOT DISTINCT FROM lag(docks_count) OVER w
                     AND installed IS NOT DISTINCT FROM lag(installed) OVER w THEN 0 ELSE 1 END AS starts
                   FROM filled WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_at)),
        numbered AS (SELECT *, sum(starts) OVER (PARTITION BY station_id ORDER BY snapshot_at) AS n FROM marked),
        periods AS (SELECT station_id, n, min(snapshot_at) AS valid_from, any_value(docks_count) AS docks_count,
                      any_value(installed) AS installed, count(*) AS snapshots FROM numbered GROUP BY 1, 2)
        SELECT station_id, valid_from, lead(valid_from) OVER (PARTITION BY station_id ORDER BY n) AS valid_to,
          docks_count, installed, docks_count = 0 AS has_capacity_error, snapshots FROM periods""",
    "station_outages": f"""WITH {_SNAPS},
        kinds AS (SELECT station_id, 'empty' AS kind, snapshot_at, bikes_count AS c FROM snaps WHERE docks_count IS DISTINCT FROM 0
                  UNION ALL SELECT station_id, 'full', snapshot_at, nbEmptyDocks FROM snaps WHERE docks_count IS DISTINCT FROM 0),
        numbered AS (SELECT *, count(*) FILTER (WHERE c <> 0) OVER w AS n, lead(snapshot_at) OVER w AS following
                     FROM kinds WHERE c IS NOT NULL WINDOW w AS (PARTITION BY station_id, kind ORDER BY snapshot_at)),
        spells AS (SELECT station_id, kind, n, min(snapshot_at) AS started_at,
                     CASE WHEN count(*) = count(following) THEN max(following) END AS ended_at, count(*) AS snapshots
                   FROM numbered WHERE c = 0 GROUP BY 1, 2, 3)
        SELECT station_id, kind, started_at, ended_at, snapshots, epoch_us(ended_at - started_at) / 6e7 AS minutes FROM spells""",
    "station_daily_availability": f"""WITH {_SNAPS}
        SELECT station_id, CAST(snapshot_at AS DATE) AS date, count(*) AS snapshots, min(bikes_count) AS min_bikes,
          avg(bikes_count) AS avg_bikes, max(bikes_count) AS max_bikes, min(nbEmptyDocks) AS min_empty_docks,
          avg(nbEmptyDocks) AS avg_empty_docks, max(nbEmptyDocks) AS max_empty_docks, max(docks_count) AS docks_count,
          count(*) FILTER (WHERE bikes_count = 0) AS empty_snapshots, count(*) FILTER (WHERE nbEmptyDocks = 0) AS full_snapshots
        FROM snaps WHERE docks_count IS DISTINCT FROM 0 GROUP BY 1, 2""",
    "station_stock_balance": f"""WITH delivered AS ({_CURRENT}),
        moves AS (WITH cycle_hire AS (SELECT * FROM delivered), {BASE} SELECT * FROM stg),
        points AS (SELECT DISTINCT ON (station_id, CAST(snapshot_at AS DATE)) station_id, snapshot_at, bikes_count
                   FROM station_snapshots WHERE bikes_count IS NOT NULL ORDER BY station_id, CAST(snapshot_at AS DATE), snapshot_at),
        periods AS (SELECT * FROM (SELECT station_id, snapshot_at AS from_at, lead(snapshot_at) OVER w AS to_at,
                      bikes_count AS bikes_before, lead(bikes_count) OVER w AS bikes_after
                    FROM points WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_at)) WHERE to_at IS NOT NULL),
        left_ AS (SELECT p.station_id, from_at, count(*) AS n FROM periods p JOIN moves m
                  ON m.start_station_id = p.station_id AND m.start_date > from_at AND m.start_date <= to_at GROUP BY 1, 2),
        came AS (SELECT p.station_id, from_at, count(*) AS n FROM periods p JOIN moves m
                 ON m.end_station_id = p.station_id AND m.end_date > from_at AND m.end_date <= to_at GROUP BY 1, 2)
        SELECT station_id, from_at, to_at, bikes_before, bikes_after, coalesce(l.n, 0) AS departures, coalesce(c.n, 0) AS arrivals,
          bikes_after - bikes_before - coalesce(c.n, 0) + coalesce(l.n, 0) AS unexplained_bikes
        FROM periods LEFT JOIN left_ l USING (station_id, from_at) LEFT JOIN came c USING (station_id, from_at)""",
    "hires_in_progress_by_hour": """WITH spans AS (SELECT DISTINCT rental_id, start_date AS s, end_date AS e FROM fact WHERE end_date > start_date),
        touched AS (SELECT unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour, s, e FROM spans),
        instants AS (SELECT DISTINCT hour, greatest(hour, s) AS i FROM touched),
        levels AS (SELECT i.hour, i.i, count(*) AS n FROM instants i JOIN touched t ON t.hour = i.hour AND t.s <= i.i AND t.e > i.i GROUP BY 1, 2),
        peaks AS (SELECT hour, max(n) AS peak FROM levels GROUP BY 1)
        SELECT hour, count(*) AS rentals, any_value(peak) AS peak,
          sum(epoch_us(least(e, hour + INTERVAL 1 HOUR) - greatest(s, hour))) / 3.6e9 AS average
        FROM touched JOIN peaks USING (hour) GROUP BY 1""",
}

FINAL |= {
    "route_volume_by_month": """SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, start_station_id, end_station_id,
          count(*) AS trip_count FROM fact
        WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND NOT is_round_trip AND NOT is_missing_end_id
          AND NOT is_anomalous_duration GROUP BY 1, 2, 3""",
    "build_incomplete_trips": """WITH lost AS (SELECT DISTINCT ON (rental_id) * FROM stg WHERE is_incomplete_trip),
        ahead AS (SELECT DISTINCT ON (l.rental_id) l.rental_id AS lost_id, s.rental_id AS next_rental_id, s.start_date AS next_start_date,
                    s.start_station_id AS next_start_station_id
                  FROM lost l JOIN stg s ON s.bike_id = l.bike_id AND s.start_date > l.start_date
                  ORDER BY l.rental_id, s.start_date, s.rental_id)
        SELECT rental_id, bike_id, bike_model, start_date, start_station_id, start_station_name, next_rental_id, next_start_date,
          next_start_station_id, date_diff('day', CAST(start_date AS DATE), CAST(next_start_date AS DATE)) AS days_missing,
          CASE WHEN bike_id IS NOT NULL THEN next_rental_id IS NOT NULL END AS seen_again
        FROM lost LEFT JOIN ahead ON lost_id = rental_id""",
}

_DELIVERED = "duration, duration_ms, bike_id, bike_model, end_date, end_station_id, end_station_name, start_date, start_station_id, " \
             "start_station_name, end_station_logical_terminal, start_station_logical_terminal, end_station_priority_id"

FINAL |= {
    "rides_until_workshop": """WITH events AS (SELECT DISTINCT bike_id, rental_id, start_date, coalesce(is_maintenance_trip, false) AS visit FROM stg
                   WHERE bike_id IS NOT NULL AND (is_maintenance_trip OR rental_id IN (SELECT rental_id FROM fact))),
        numbered AS (SELECT *, count(*) FILTER (WHERE visit) OVER (PARTITION BY bike_id ORDER BY start_date, rental_id) AS visits FROM events),
        placed AS (SELECT bike_id, visit, CASE WHEN visit THEN visits - 1 ELSE visits END AS stretch FROM numbered),
        bounds AS (SELECT bike_id, unnest(range(count(*) FILTER (WHERE visit) + 1)) AS stretch, count(*) FILTER (WHERE visit) AS visits FROM events GROUP BY 1),
        stretches AS (SELECT b.bike_id, b.stretch < b.visits AS closed, count(*) FILTER (WHERE NOT p.visit) AS rides
                      FROM bounds b LEFT JOIN placed p USING (bike_id, stretch) GROUP BY b.bike_id, b.stretch, b.visits),
        known AS (SELECT coalesce(model_category, 'Unknown') AS model_category, rides, closed FROM stretches LEFT JOIN dim_bike USING (bike_id)),
        points AS (SELECT model_category, rides, count(*) AS visits FROM known WHERE closed GROUP BY 1, 2),
        risk AS (SELECT p.model_category, p.rides, count(*) AS at_risk, any_value(p.visits) AS visits
                 FROM points p JOIN known k ON k.model_category = p.model_category AND k.rides >= p.rides GROUP BY 1, 2)
        SELECT *, product(1 - visits / at_risk) OVER (PARTITION BY model_category ORDER BY rides) AS survival FROM risk""",
    "build_hire_versions": f"""WITH delivered AS (SELECT DISTINCT rental_id, {_DELIVERED}, 0 AS from_batch, CAST(NULL AS TIMESTAMP) AS known_from FROM cycle_hire
                    UNION ALL SELECT DISTINCT rental_id, {_DELIVERED}, load_batch, loaded_at FROM cycle_hire_updates),
        compared AS (SELECT *, row({_DELIVERED}) AS v, lag(row({_DELIVERED})) OVER w AS b, row_number() OVER w AS n
                     FROM delivered WINDOW w AS (PARTITION BY rental_id ORDER BY from_batch))
        SELECT * EXCLUDE (v, b, n), lead(from_batch) OVER (PARTITION BY rental_id ORDER BY from_batch) AS to_batch
        FROM compared WHERE n = 1 OR v IS DISTINCT FROM b""",
    "unmet_demand": f"""WITH {_SNAPS}, delivered AS ({_CURRENT}),
        hires AS (WITH cycle_hire AS (SELECT * FROM delivered), {BASE} SELECT DISTINCT rental_id, start_station_id, end_station_id, start_date, end_date FROM fact),
        kinds AS (SELECT station_id, 'empty' AS kind, snapshot_at, bikes_count AS c FROM snaps WHERE docks_count IS DISTINCT FROM 0
                  UNION ALL SELECT station_id, 'full', snapshot_at, nbEmptyDocks FROM snaps WHERE docks_count IS DISTINCT FROM 0),
        counted AS (SELECT DISTINCT station_id, kind, snapshot_at, c = 0 AS is_out FROM kinds WHERE c IS NOT NULL),
        spans AS (SELECT * FROM (SELECT *, lead(snapshot_at) OVER (PARTITION BY station_id, kind ORDER BY snapshot_at) AS until FROM counted) WHERE until IS NOT NULL),
        hours AS (SELECT *, unnest(generate_series(date_trunc('hour', snapshot_at), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM spans),
        times AS (SELECT station_id, kind, dayofweek(h) IN (0, 6) AS is_weekend, hour(h) AS hour_of_day, is_out,
                    epoch_us(least(until, h + INTERVAL 1 HOUR) - greatest(snapshot_at, h)) AS t FROM hours),
        totals AS (SELECT station_id, kind, is_weekend, hour_of_day, coalesce(sum(t) FILTER (WHERE NOT is_out), 0) AS i,
                     coalesce(sum(t) FILTER (WHERE is_out), 0) AS o FROM times GROUP BY 1, 2, 3, 4),
        moves AS (SELECT start_station_id AS station_id, 'empty' AS kind, start_date AS moved FROM hires UNION ALL SELECT end_station_id, 'full', end_date FROM hires),
        served AS (SELECT station_id, kind, dayofweek(moved) IN (0, 6) AS is_weekend, hour(moved) AS hour_of_day, count(*) AS n
                   FROM moves JOIN spans USING (station_id, kind) WHERE NOT is_out AND moved >= snapshot_at AND moved < until GROUP BY 1, 2, 3, 4)
        SELECT station_id, kind, is_weekend, hour_of_day, i / 3.6e9 AS hours_in, o / 3.6e9 AS hours_out, coalesce(n, 0) AS rentals,
          CASE WHEN i >= 3600000000 THEN coalesce(n, 0) / (i / 3.6e9) * (o / 3.6e9) END AS lost_rentals
        FROM totals LEFT JOIN served USING (station_id, kind, is_weekend, hour_of_day)""",
}


def expected_sql() -> dict[str, str]:
    """Complete statements, keyed by query name."""
    return {name: f"WITH {BASE}\n{body}" if not body.lstrip().upper().startswith("WITH")
            else body.replace("WITH ", f"WITH {BASE},\n", 1)
            for name, body in FINAL.items()}
