"""The published jobs restated as DuckDB SQL, used to check the Spark jobs.

Each constant is one statement over the landed tables registered as views under
their own names (``state_vectors``, ``weather_reports``, ``weather_responses``,
``city_list``).  The run instant is the jobs' default: the latest flight landing
time, or the latest weather file stamp for weather-only jobs.  Time stamps are
compared in UTC.
"""

from __future__ import annotations

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_INT = r"'^[+-]?[0-9]+$'"


def _slot(i: int, name: str, kind: str) -> str:
    t = f"state[{i + 1}]"
    if kind == "string":
        return f"{t} as {name}"
    if kind in ("bigint", "int"):
        return f"case when regexp_matches({t}, {_INT}) then try_cast({t} as {kind.upper()}) end as {name}"
    if kind == "float":
        return f"case when regexp_matches({t}, {_NUM}) then try_cast({t} as FLOAT) end as {name}"
    if kind == "boolean":
        return f"case {t} when 'true' then true when 'false' then false end as {name}"
    raise ValueError(kind)


_SLOTS = [
    ("icao24", "string"), ("callsign", "string"), ("origin_country", "string"),
    ("time_position", "bigint"), ("last_contact", "bigint"), ("longitude", "float"),
    ("latitude", "float"), ("baro_altitude", "float"), ("on_ground", "boolean"),
    ("velocity", "float"), ("true_track", "float"), ("vertical_rate", "float"),
    ("sensors", "string"), ("geo_altitude", "float"), ("squawk", "string"),
    ("spi", "boolean"), ("position_source", "int"),
]

FLIGHT_RUN = "(select max(landed_at) from state_vectors)"
WEATHER_RUN = (
    "(select max(strptime(regexp_extract(file_name, '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S')) from weather_reports)"
)


def _ist(run: str) -> str:
    return f"timezone('Asia/Kolkata', ({run})::TIMESTAMPTZ)"


def silver_flights_cte(run: str = FLIGHT_RUN) -> str:
    slots = ",\n    ".join(_slot(i, n, k) for i, (n, k) in enumerate(_SLOTS))
    return f"""silver_flights as (
  select
    {slots},
    doc_time as snapshot_time, doc_name as source_doc,
    {_ist(run)} as processed_timestamp,
    cast(year({_ist(run)}) as int) as year, cast(month({_ist(run)}) as int) as month,
    cast(day({_ist(run)}) as int) as day
  from state_vectors where state is not null
)"""


def silver_weather_cte(run: str = FLIGHT_RUN) -> str:
    return f"""weather_flat as (
  select name as city, sys.country as country, coord.lat as lat, coord.lon as lon,
    weather[1].main as weather, weather[1].description as description,
    case when json_valid(main) then case when json_type(main) = 'OBJECT' then
         case when json_type(main, '$.temp') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (main->>'$.temp')::DOUBLE end end end as temp,
    case when json_valid(main) then case when json_type(main) = 'OBJECT' then
         case when json_type(main, '$.humidity') in ('BIGINT', 'UBIGINT') then (main->>'$.humidity')::BIGINT end end end as humidity,
    wind.speed as wind_speed, dt as observed_time, file_name as source_file,
    {_ist(run)} as timestamp_sil
  from weather_reports where main is not null and main <> ''
),
silver_weather as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by source_file, city, country, weather
      order by observed_time desc nulls last, temp nulls last, lat nulls last, lon nulls last,
               description nulls last, humidity nulls last, wind_speed nulls last) as rn
    from weather_flat) where rn = 1
)"""


def _hav(lat1, lon1, lat2, lon2) -> str:
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    # Clamp with CASE: least() would turn a null term into 1.
    return f"2 * 6371.0 * asin(sqrt(case when ({a}) > 1.0 then 1.0 else ({a}) end))"


def pairs_cte(run: str = FLIGHT_RUN) -> str:
    return f"""{silver_flights_cte(run)},
{silver_weather_cte(run)},
stations as (
  select *, cast(floor(epoch(strptime(regexp_extract(source_file, '(\\d{{8}}_\\d{{6}})', 1), '%Y%m%d_%H%M%S')) / 3600) * 3600 as bigint) as run_hour
  from silver_weather where lat is not null and lon is not null
),
flights as (
  select *, cast(floor(snapshot_time / 3600) * 3600 as bigint) as snap_hour
  from silver_flights where latitude is not null and longitude is not null
),
hour_map as (
  select f.snap_hour, max(s.run_hour) as station_hour
  from (select distinct snap_hour from flights) f join (select distinct run_hour from stations) s on s.run_hour <= f.snap_hour
  group by f.snap_hour
),
pairs as (
  select f.*, s.city, s.country, s.lat, s.lon, s.weather, s.description, s.temp, s.humidity,
    s.wind_speed, s.observed_time, s.source_file, s.timestamp_sil,
    {_hav('f.latitude::DOUBLE', 'f.longitude::DOUBLE', 's.lat', 's.lon')} as distance_km
  from flights f join hour_map h using (snap_hour)
  join stations s on s.run_hour = h.station_hour
    and abs(s.lat - f.latitude::DOUBLE) <= 2 and abs(s.lon - f.longitude::DOUBLE) <= 2
)"""


_NEAREST_ORDER = "round(distance_km, 9) nulls last, country nulls last, city nulls last, timestamp_sil desc nulls last, weather nulls last"


def enriched_cte(run: str = FLIGHT_RUN) -> str:
    return f"""{pairs_cte(run)},
enriched as (
  select * exclude (rn, snap_hour), cast(({run})::TIMESTAMPTZ at time zone 'UTC' as date) as processing_date
  from (select *, row_number() over (partition by icao24, snapshot_time order by {_NEAREST_ORDER}) as rn from pairs)
  where rn = 1
)"""


SILVER_FLIGHTS = f"with {silver_flights_cte()} select * from silver_flights"

SILVER_WEATHER = f"with {silver_weather_cte(WEATHER_RUN)} select * from silver_weather"

BOX_PAIRS = f"""with {pairs_cte()}
select icao24, snapshot_time, latitude, longitude, city, country, lat, lon, source_file, distance_km from pairs"""

ENRICHED_PER_SNAPSHOT = f"""with {enriched_cte()}
select icao24, snapshot_time, latitude, longitude, city, country, lat, lon, weather, description, temp,
  humidity, wind_speed, observed_time, source_file, distance_km, processing_date from enriched"""

ENRICHED_PER_AIRCRAFT = f"""with {pairs_cte()}
select icao24, snapshot_time, latitude, longitude, city, country, lat, lon, weather, description, distance_km
from (select *, row_number() over (partition by icao24 order by {_NEAREST_ORDER}, snapshot_time nulls last) as rn from pairs)
where rn = 1"""

_STORM = "description in ('very heavy rain', 'heavy intensity rain', 'moderate rain')"
_EVENT_DATE = "cast(to_timestamp(time_position) at time zone 'UTC' as date)"

STORM_IMPACT = f"""with {enriched_cte()}
select {_EVENT_DATE} as date, country, city, count(*) as count,
  count(*) filter (where {_STORM}) as flights_in_storm
from enriched group by all"""

STORM_HOTSPOTS = f"""with {enriched_cte()}
select {_EVENT_DATE} as normal_date, country, city, count(*) as total_flights,
  count(*) filter (where {_STORM}) as storm
from enriched group by all having count(*) filter (where {_STORM}) > 0"""

FLIGHT_WEATHER = f"""with {enriched_cte()}
select icao24, snapshot_time, origin_country, time_position, latitude, longitude, geo_altitude, velocity,
  city as weather_nearest_city, weather, description, temp, humidity, wind_speed, distance_km,
  strftime({_ist(FLIGHT_RUN)}, '%Y-%m-%d %H:%M:%S') as timestamp_ist
from enriched"""


def _round2(x: str) -> str:
    # Half away from zero on the shortest decimal text of the double.
    return f"cast(round(cast(cast({x} as varchar) as decimal(38, 18)), 2) as double)"


CITY_HISTORY = f"""with {silver_weather_cte(WEATHER_RUN)}
select country, city, lat, lon, {_round2('avg(temp)')} as average_temp, max(wind_speed) as max_wind,
  {_round2('avg(humidity)')} as average_humidity
from silver_weather group by all"""

UNMATCHED = f"""with {pairs_cte()},
matched as (select distinct snapshot_time, latitude, longitude from pairs)
select f.icao24, f.snapshot_time, f.source_doc, f.latitude, f.longitude, f.on_ground
from silver_flights f
where f.latitude is not null and f.longitude is not null
  and not exists (select 1 from matched m where m.snapshot_time = f.snapshot_time
                  and m.latitude = f.latitude and m.longitude = f.longitude)"""


# --------------------------------------------------------------------------- flight reports

_SF = f"with {silver_flights_cte()}"

AIRCRAFT_PER_COUNTRY_SNAPSHOT = f"""{_SF}
select snapshot_time, origin_country, count(distinct icao24) as aircraft,
  count(distinct case when on_ground = false then icao24 end) as airborne, count(*) as states
from silver_flights group by all"""

AIRCRAFT_DENSITY_GRID = f"""{_SF}
select snapshot_time, cast(floor(latitude::DOUBLE) as int) as cell_lat, cast(floor(longitude::DOUBLE) as int) as cell_lon,
  count(distinct icao24) as aircraft, count(*) as positions
from silver_flights where latitude is not null and longitude is not null group by all"""

REPEATED_ADDRESSES = f"""{_SF}
select snapshot_time, icao24, count(*) as rows,
  count(distinct case when latitude is not null and longitude is not null then (latitude, longitude) end) as distinct_positions,
  count(distinct callsign) as callsigns
from silver_flights where icao24 is not null group by all having count(*) > 1"""

STALE_POSITIONS = f"""{_SF}
select icao24, snapshot_time, time_position, snapshot_time - time_position as age, source_doc
from silver_flights where time_position is not null and snapshot_time - time_position > 300"""

POSITION_LATENCY = f"""{_SF}
select source_doc, min(snapshot_time) as snapshot_time, count(*) as fixes, avg(snapshot_time - time_position) as mean_age,
  max(snapshot_time - time_position) as max_age
from silver_flights where time_position is not null group by source_doc"""

FREQUENT_ADDRESSES = f"""{_SF}
select icao24, count(*) as rows_estimate from silver_flights where icao24 is not null group by all
having count(*) > 0.01 * (select count(*) from silver_flights)"""

AIRCRAFT_TRACK_DISTANCE = f"""{_SF},
p as (select distinct icao24, snapshot_time, latitude, longitude from silver_flights
      where icao24 is not null and latitude is not null and longitude is not null),
good as (select * from p where icao24 not in (
  select icao24 from p group by icao24, snapshot_time having count(*) > 1)),
legs as (select icao24, {_hav('lag(latitude) over w', 'lag(longitude) over w', 'latitude', 'longitude')} as leg_km
  from good window w as (partition by icao24 order by snapshot_time))
select icao24, count(*) as snapshots, count(leg_km) as legs, coalesce(sum(leg_km), 0) as track_km, max(leg_km) as max_leg_km
from legs group by icao24"""


def _bad_slots() -> str:
    terms = []
    for i, (n, k) in enumerate(_SLOTS):
        if k == "string":
            continue
        typed = _slot(i, n, k).rsplit(" as ", 1)[0]
        terms.append(f"(case when state[{i + 1}] is not null and ({typed}) is null then 1 else 0 end)")
    return " + ".join(terms)


FLIGHT_SLOT_QUALITY = f"""with s as (select doc_name, state,
  {_bad_slots()} as bad,
  {_slot(6, 'latitude', 'float').rsplit(' as ', 1)[0]} as lat,
  {_slot(5, 'longitude', 'float').rsplit(' as ', 1)[0]} as lon
  from state_vectors),
rep as (select doc_name, sum(n - 1) as repeated_states from
  (select doc_name, state, count(*) as n from s where state is not null group by all) group by doc_name)
select doc_name, count(state) as states,
  count(*) filter (where state is not null and len(state) < 17) as short_states,
  coalesce(sum(bad) filter (where state is not null), 0) as bad_values,
  count(*) filter (where state is not null and (lat is null or lon is null)) as no_position,
  coalesce(any_value(repeated_states), 0) as repeated_states
from s left join rep using (doc_name) group by doc_name"""

LATE_DOCUMENTS = """with d as (select distinct doc_name, doc_time, landed_at,
  regexp_extract(doc_name, '^[^/]*/(.*)/[^/]*$', 1) as feed from state_vectors)
select a.doc_name, a.doc_time, a.landed_at, epoch(a.landed_at)::BIGINT - a.doc_time as delay_seconds, count(*) as overtaken_by
from d a join d b on a.feed = b.feed and b.doc_time > a.doc_time and b.landed_at < a.landed_at
group by all"""

# --------------------------------------------------------------------------- weather reports

_SW = f"with {silver_weather_cte(WEATHER_RUN)}"
_RUN_HOUR = "date_trunc('hour', strptime(regexp_extract(source_file, '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S'))"

CITY_WEATHER_EXTREMES = f"""{_SW}
select country, city, lat, lon, count(*) as reports, min(temp) as min_temp, max(temp) as max_temp,
  min(humidity) as min_humidity, max(humidity) as max_humidity,
  min(observed_time) filter (where temp = (select min(temp) from silver_weather w2 where w2.country is not distinct from silver_weather.country
       and w2.city is not distinct from silver_weather.city and w2.lat is not distinct from silver_weather.lat and w2.lon is not distinct from silver_weather.lon)) as min_temp_time,
  min(observed_time) filter (where temp = (select max(temp) from silver_weather w2 where w2.country is not distinct from silver_weather.country
       and w2.city is not distinct from silver_weather.city and w2.lat is not distinct from silver_weather.lat and w2.lon is not distinct from silver_weather.lon)) as max_temp_time
from silver_weather group by all"""

CITY_WEATHER_DAILY = f"""{_SW}
select country, city, lat, lon, cast(to_timestamp(observed_time) at time zone 'UTC' as date) as day, count(*) as reports,
  avg(temp) as mean_temp, min(temp) as min_temp, max(temp) as max_temp, avg(humidity) as mean_humidity, max(wind_speed) as max_wind
from silver_weather group by all"""

_STORM_W = "description in ('very heavy rain', 'heavy intensity rain', 'moderate rain')"

STORM_HOURS_PER_CITY = f"""{_SW},
h as (select country, city, lat, lon, epoch({_RUN_HOUR})::BIGINT as hour, max(case when {_STORM_W} then 1 else 0 end) as stormy
      from silver_weather group by all),
i as (select *, hour - 3600 * row_number() over (partition by country, city, lat, lon order by hour) as island from h where stormy = 1),
l as (select country, city, lat, lon, max(n) as longest from (select country, city, lat, lon, island, count(*) as n from i group by all) group by all)
select h.country, h.city, h.lat, h.lon, count(*) as hours, sum(stormy) as storm_hours, coalesce(any_value(l.longest), 0) as longest_storm
from h left join l on h.country is not distinct from l.country and h.city is not distinct from l.city
  and h.lat is not distinct from l.lat and h.lon is not distinct from l.lon
group by h.country, h.city, h.lat, h.lon"""

CONDITION_TRANSITIONS = f"""{_SW},
s as (select * from (select country, city, lat, lon, {_RUN_HOUR} as hour, weather,
        row_number() over (partition by country, city, lat, lon, {_RUN_HOUR} order by observed_time desc nulls last, weather nulls last) as rn
      from silver_weather) where rn = 1),
t as (select country, city, lat, lon, lag(hour) over w as from_hour, hour as to_hour,
        lag(weather) over w as from_weather, weather as to_weather
      from s window w as (partition by country, city, lat, lon order by hour))
select * from t where from_hour is not null and from_weather is distinct from to_weather"""

CONDITION_MIX = f"""{_SW}
select {_RUN_HOUR} as hour_start, weather, count(*) as rows, count(distinct (country, city, lat, lon)) as cities
from silver_weather group by all"""

SHARED_CITY_NAMES = """select name, count(distinct id) as ids, count(distinct {'c': sys.country}) as countries,
  count(distinct (coord.lat, coord.lon)) as places
from weather_reports group by name having count(distinct id) > 1"""

STALE_OBSERVATIONS = """select file_name, id, name, dt,
  epoch(strptime(regexp_extract(file_name, '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S'))::BIGINT - dt as age
from weather_reports
where epoch(strptime(regexp_extract(file_name, '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S'))::BIGINT - dt > 3600"""

WEATHER_REPORT_QUALITY = f"""with {silver_weather_cte(WEATHER_RUN)},
base as (select file_name, count(*) as reports,
  count(*) filter (where main is null or main = '') as dropped,
  count(*) filter (where main is not null and main <> '' and coalesce(case when json_valid(main) then
                   case when json_type(main) = 'OBJECT' then json_type(main, '$.temp') in ('DOUBLE', 'BIGINT', 'UBIGINT') end end, false) = false) as unreadable,
  count(*) filter (where weather is null or len(weather) = 0) as no_condition
  from weather_reports group by file_name),
kept as (select source_file as file_name, count(*) as n from weather_flat group by all),
out as (select source_file as file_name, count(*) as n from silver_weather group by all)
select b.file_name, reports, dropped, unreadable, no_condition, coalesce(k.n, 0) - coalesce(o.n, 0) as deduplicated
from base b left join kept k using (file_name) left join out o using (file_name)"""

# --------------------------------------------------------------------------- responses and lists

_WS = r"'^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$'"

LOCATION_LIST = f"""select list_name, line_no, regexp_replace(line, {_WS}, '', 'g') as city from city_list
where regexp_replace(line, {_WS}, '', 'g') <> ''"""

_OUTCOMES = """outcomes as (
  select request_id, run_name, requested_city, payload,
    coalesce(case when json_valid(payload) then json_type(payload) = 'OBJECT' end, false) as parsed,
    coalesce(list_contains(case when json_valid(payload) then case when json_type(payload) = 'OBJECT' then json_keys(payload) end end, 'error'), false) as has_error
  from weather_responses),
routed as (
  select request_id, run_name, requested_city,
    case when parsed and not has_error then 'ok' else 'failed' end as outcome,
    case when parsed then case when has_error then payload->>'$.error' end end as error,
    case when parsed then case when not has_error then payload->>'$.name' else payload->>'$.city' end end as city_in_payload
  from outcomes)"""

RESPONSE_ROUTING = f"with {_OUTCOMES} select request_id, run_name, outcome, error, city_in_payload from routed"

WEATHER_FETCH_LANDING = f"""with {_OUTCOMES}
select run_name, count(*) filter (where outcome = 'ok') as successful_calls, count(*) filter (where outcome = 'failed') as failed_calls,
  case when count(*) filter (where outcome = 'ok') > 0 then run_name end as output_location
from routed group by run_name"""

LOCATION_FAILURES = f"""with {_OUTCOMES}
select requested_city, count(*) as requests, count(*) filter (where outcome = 'failed') as failures,
  count(distinct case when outcome = 'failed' then run_name end) as runs_failed,
  arg_max_null(error, (run_name, request_id)) filter (where outcome = 'failed') as last_error
from routed group by requested_city having count(*) filter (where outcome = 'failed') > 0"""

LOCATION_COVERAGE = f"""with {_OUTCOMES},
per_run as (select run_name, count(*) as requested, count(distinct requested_city) as distinct_requested,
  count(*) filter (where outcome = 'ok') as succeeded, count(*) filter (where outcome = 'failed') as failed
  from routed group by run_name),
landed as (select file_name as run_name, count(*) as landed from weather_reports group by all)
select p.*, coalesce(l.landed, 0) as landed from per_run p left join landed l using (run_name)"""

# --------------------------------------------------------------------------- enriched reports

_EN = f"with {enriched_cte()}"

DISTINCT_AIRCRAFT_PER_CITY_DAY = f"""{_EN}
select {_EVENT_DATE} as date, country, city, count(distinct icao24) as aircraft,
  count(distinct case when {_STORM} then icao24 end) as storm_aircraft
from enriched group by all"""

STORM_EXPOSURE_PER_AIRCRAFT = f"""{_EN}
select icao24, count(*) as snapshots, count(*) filter (where {_STORM}) as storm_snapshots,
  min(snapshot_time) filter (where {_STORM}) as first_storm_time,
  count(distinct case when {_STORM} then {{'country': country, 'city': city}} end) as storm_cities
from enriched group by all"""

HOURLY_STORM_SHARE = f"""{_EN}
select to_timestamp(floor(snapshot_time / 3600) * 3600) at time zone 'UTC' as hour_start, count(*) as matched,
  count(*) filter (where {_STORM}) as in_storm, (count(*) filter (where {_STORM}))::DOUBLE / count(*) as storm_share
from enriched group by all"""

AIRBORNE_STORM_EXPOSURE = f"""{_EN}
select {_EVENT_DATE} as date, country, city, count(*) as airborne, count(*) filter (where {_STORM}) as airborne_in_storm,
  count(distinct case when {_STORM} then icao24 end) as aircraft
from enriched where on_ground = false group by all"""


# --------------------------------------------------------------------------- multi-run jobs
# Runs every 6 hours on the hour, from the first hour after the earliest flight
# landing up to the first hour at or after the latest one (the jobs' default).

_FIRST = "((floor(epoch((select min(landed_at) from state_vectors)) / 3600) + 1) * 3600)"
_LAST = "(ceil(epoch((select max(landed_at) from state_vectors)) / 3600) * 3600)"


def _run_at(t: str, step: int = 3600) -> str:
    """The first scheduled run at or after epoch ``t`` (null when after the last run)."""
    return (
        f"(case when {t} > {_LAST} then null when {t} <= {_FIRST} then {_FIRST} "
        f"else least({_FIRST} + ceil(({t} - {_FIRST}) / {step}) * {step}, {_LAST}) end)"
    )


def _run_ts(t: str) -> str:
    return f"to_timestamp({_run_at(t)})"


_FILE_STAMP = "epoch(strptime(regexp_extract(file_name, '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S'))"


def _with_runs(body: str) -> str:
    """Rename the landed views so the silver CTEs see only rows taken by some run,
    each carrying its run instant (``run_at``)."""
    return body.replace("from state_vectors where state is not null", "from sv_runs where state is not null").replace(
        "from weather_reports where main is not null", "from wr_runs where main is not null"
    )


_RUN_VIEWS = f"""sv_runs as (select *, {_run_ts('epoch(landed_at)')} as run_at from state_vectors
  where {_run_at('epoch(landed_at)')} is not null),
wr_runs as (select *, {_run_ts(_FILE_STAMP)} as run_at from weather_reports
  where {_run_at(_FILE_STAMP)} is not null)"""

FLIGHT_INGEST_RESTART = "with " + _RUN_VIEWS + ",\n" + _with_runs(silver_flights_cte("run_at")) + "\nselect * from silver_flights"

WEATHER_INGEST_RESTART = "with " + _RUN_VIEWS + ",\n" + _with_runs(silver_weather_cte("run_at")) + "\nselect * from silver_weather"

_ENRICH_RUNS = "with " + _RUN_VIEWS + ",\n" + _with_runs(pairs_cte("run_at")).replace(
    "    s.wind_speed, s.observed_time, s.source_file, s.timestamp_sil,",
    "    s.wind_speed, s.observed_time, s.source_file, s.timestamp_sil, f.processed_timestamp as flight_run,",
) + f""",
enriched as (
  select * exclude (rn, snap_hour) from (
    select *, row_number() over (partition by icao24, snapshot_time order by {_NEAREST_ORDER}) as rn from pairs)
  where rn = 1)"""

ENRICH_NEW_FLIGHTS = _ENRICH_RUNS + """
select icao24, snapshot_time, latitude, longitude, time_position, city, country, lat, lon, weather, description,
  distance_km, source_file,
  cast(timezone('UTC', timezone('Asia/Kolkata', flight_run)) as date) as processing_date,
  cast(year(cast(timezone('UTC', timezone('Asia/Kolkata', flight_run)) as date)) as int) as year,
  cast(month(cast(timezone('UTC', timezone('Asia/Kolkata', flight_run)) as date)) as int) as month,
  day
from enriched"""

STORM_IMPACT_UPSERT = _ENRICH_RUNS + f"""
select {_EVENT_DATE} as date, country, city, count(*) as count,
  count(*) filter (where {_STORM}) as flights_in_storm, max(processed_timestamp) as timestamp
from enriched group by all"""

FLIGHT_WEATHER_APPEND = _ENRICH_RUNS + """
select icao24, snapshot_time, origin_country, time_position, latitude, longitude, city as weather_nearest_city,
  description, distance_km, strftime(processed_timestamp, '%Y-%m-%d %H:%M:%S') as timestamp_ist
from enriched"""

CITY_HISTORY_UPSERT = "with " + _RUN_VIEWS + ",\n" + _with_runs(silver_weather_cte("run_at")) + f"""
select country, city, lat, lon, {_round2('avg(temp)')} as average_temp, max(wind_speed) as max_wind,
  {_round2('avg(humidity)')} as average_humidity
from silver_weather group by all"""

CURRENT_WEATHER_UPSERT = f"""with w as (select * from weather_reports where {_run_at(_FILE_STAMP)} is not null),
best as (select *, row_number() over (partition by id order by dt desc nulls last, file_name desc nulls last, name nulls last) as rn from w)
select id, name, sys.country as country, coord.lat as lat, coord.lon as lon, weather[1].main as weather,
  weather[1].description as description,
  case when json_valid(main) then case when json_type(main) = 'OBJECT' then
       case when json_type(main, '$.temp') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (main->>'$.temp')::DOUBLE end end end as temp,
  dt
from best where rn = 1"""

PARTITIONED_LAYER_READBACK = f"""with {silver_weather_cte(WEATHER_RUN)}
select * replace (nullif(country, '') as country) from silver_weather"""

ENRICH_BACKFILL_RANGE = f"""{_EN}
select icao24, snapshot_time, latitude, longitude, city, country, weather, description, distance_km, processing_date
from enriched
where floor(snapshot_time / 3600) * 3600 between (select min(floor(snapshot_time / 3600) * 3600) from silver_flights)
  and (select min(floor(snapshot_time / 3600) * 3600) from silver_flights) + 11 * 3600"""

LAYER_SQL_BY_PARTITION = f"""{_SF}
select day, count(*) as rows, count(distinct icao24) as aircraft from silver_flights group by day"""

BRONZE_TO_GOLD_RUN = f"""with {enriched_cte()}
select 'silver_flights' as layer, (select count(*) from silver_flights) as row_count
union all select 'silver_weather', (select count(*) from silver_weather)
union all select 'silver_enriched', (select count(*) from enriched)
union all select 'gold_storm_impact', (select count(*) from (select distinct {_EVENT_DATE}, country, city from enriched))
union all select 'gold_flight_weather', (select count(*) from enriched)
union all select 'gold_city_history', (select count(*) from (select distinct country, city, lat, lon from silver_weather))"""

NEAREST_UNBOUNDED = f"""with {pairs_cte().replace(
    "    and abs(s.lat - f.latitude::DOUBLE) <= 2 and abs(s.lon - f.longitude::DOUBLE) <= 2", "")}
select icao24, snapshot_time, latitude, longitude, city, country, lat, lon, distance_km
from (select *, row_number() over (partition by icao24, snapshot_time order by {_NEAREST_ORDER}) as rn from pairs)
where rn = 1"""

RANK_CANDIDATES = f"""with {pairs_cte()}
select icao24, snapshot_time, row_number() over (partition by icao24, snapshot_time order by {_NEAREST_ORDER}) as rank,
  latitude, longitude, city, country, weather, distance_km
from pairs"""

NEAREST_K = f"""with {pairs_cte()}
select * from (select icao24, snapshot_time,
  row_number() over (partition by icao24, snapshot_time order by {_NEAREST_ORDER}) as rank,
  city, country, lat, lon, weather, distance_km from pairs) where rank <= 3"""

AIRCRAFT_STORM_ENTRIES = f"""{_EN},
steps as (select icao24, lag(snapshot_time) over w as from_snapshot, snapshot_time as to_snapshot,
    lag(country) over w as from_country, lag(city) over w as from_city,
    lag(coalesce({_STORM}, false)) over w as was_storm, country as to_country, city as to_city,
    description as to_description, coalesce({_STORM}, false) as is_storm
  from enriched where icao24 is not null window w as (partition by icao24 order by snapshot_time))
select icao24, from_snapshot, to_snapshot, from_country, from_city, to_country, to_city, to_description
from steps where from_snapshot is not null and not was_storm and is_storm"""


CLOSE_ENCOUNTERS = f"""{_SF},
r as (select distinct snapshot_time, icao24, latitude, longitude, geo_altitude::DOUBLE as height from silver_flights
  where icao24 is not null and latitude is not null and longitude is not null and geo_altitude is not null and on_ground = false),
p as (select a.snapshot_time, a.icao24 as icao24_a, b.icao24 as icao24_b, abs(a.height - b.height) as m,
    {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} as km
  from r a join r b on a.snapshot_time = b.snapshot_time and a.icao24 < b.icao24)
select snapshot_time, icao24_a, icao24_b, km as distance_km, m as altitude_diff_m
from (select *, row_number() over (partition by snapshot_time, icao24_a, icao24_b order by round(km, 9), m) as rn
      from p where km <= 9.26 and m <= 304.8) where rn = 1"""

_FLIGHTS_FLOWN = f"""
s as (select icao24, snapshot_time, count(distinct (latitude, longitude)) as spots, min(latitude) as latitude,
    min(longitude) as longitude, max(coalesce(on_ground, false)) as grounded from silver_flights
  where icao24 is not null and latitude is not null and longitude is not null group by all),
g as (select *, count(*) filter (where grounded) over (partition by icao24 order by snapshot_time) as flight from s
  where icao24 not in (select icao24 from s where spots > 1)),
l as (select *, {_hav('lag(latitude) over w', 'lag(longitude) over w', 'latitude', 'longitude')} as leg_km,
    first_value(latitude) over w as lat0, first_value(longitude) over w as lon0
  from g where not grounded window w as (partition by icao24, flight order by snapshot_time)),
d as (select icao24, min(snapshot_time) as start_time, max(snapshot_time) as end_time, count(*) as snapshots, sum(leg_km) as track_km,
    max_by({_hav('lat0', 'lon0', 'latitude', 'longitude')}, snapshot_time) as direct_km from l group by icao24, flight having count(*) > 1),
flown as (select *, case when track_km <> 0 then direct_km / track_km end as efficiency from d)"""

FLIGHT_EFFICIENCY = f"{_SF},{_FLIGHTS_FLOWN}\nselect * from flown"

ROUTE_STORM_IMPACT = f"""{_EN},{_FLIGHTS_FLOWN},
m as (select f.icao24, f.start_time, f.end_time, f.efficiency, e.snapshot_time, e.country, e.city, coalesce({_STORM}, false) as storm
  from flown f join enriched e on e.icao24 = f.icao24 and e.snapshot_time between f.start_time and f.end_time),
r as (select o.country as origin_country, o.city as origin_city, t.country as destination_country, t.city as destination_city, o.efficiency,
    exists (select 1 from m where m.icao24 = o.icao24 and m.start_time = o.start_time and m.storm) as storm
  from m o join m t on o.icao24 = t.icao24 and o.start_time = t.start_time and o.snapshot_time = o.start_time and t.snapshot_time = t.end_time)
select origin_country, origin_city, destination_country, destination_city, count(*) as flights, count(*) filter (where storm) as storm_flights,
  avg(efficiency) filter (where storm) as storm_efficiency, avg(efficiency) filter (where not storm) as clear_efficiency from r group by all"""

CITY_TRAFFIC_WEATHER = f"""{_EN},
h as (select country, city, lat, lon, epoch({_RUN_HOUR})::BIGINT as hour, max(coalesce({_STORM}, false)) as stormy,
    avg(temp::DECIMAL(20, 10)) as temp, avg(humidity) as humidity, avg(wind_speed::DECIMAL(20, 10)) as wind from silver_weather group by all),
t as (select country, city, lat, lon, snapshot_time // 3600 * 3600 as hour, count(*) as traffic from enriched group by all),
j as (select h.*, coalesce(traffic, 0)::DOUBLE as traffic from h left join t on h.country is not distinct from t.country
  and h.city is not distinct from t.city and h.lat = t.lat and h.lon = t.lon and h.hour = t.hour)
select country, city, lat, lon, count(*) as hours,
  {", ".join(f"""case when count(distinct {c}) > 1 and count(distinct case when {c} is not null then traffic end) > 1
    then round(corr(traffic, {c}), 6) end as {c}_correlation""" for c in ("temp", "humidity", "wind"))},
  avg(traffic) filter (where stormy) as storm_traffic, avg(traffic) filter (where not stormy) as clear_traffic from j group by all"""

COUNTRY_TEMPERATURE_TRENDS = f"""{_SW},
h as (select country, city, lat, lon, epoch({_RUN_HOUR}) / 86400 as day, avg(temp) as temp
  from silver_weather where temp is not null group by all),
c as (select *, count(*) over w as hours, avg(day) over w as mean_day, avg(temp) over w as level from h
  window w as (partition by country, city, lat, lon)),
levels as (select country, count(*) as cities, avg(level) as mean_temp, min(level) as coldest_city_temp, max(level) as warmest_city_temp
  from (select distinct country, city, lat, lon, level from c) group by country)
select l.*, (select case when max(hours) > 1 then round(sum((day - mean_day) * (temp - level)) / sum((day - mean_day) ** 2), 6) end
  from c where c.country is not distinct from l.country) as trend_per_day from levels l"""

HOURLY_RUN_HEALTH = f"""with {_OUTCOMES},
s as (select doc_time // 3600 * 3600 as hour, count(distinct doc_name) as documents,
    max(floor(epoch(landed_at) - doc_time))::BIGINT as max_delay_seconds, count(state) as states,
    count(*) filter (where state is not null and len(state) >= 17 and {_bad_slots()} = 0) as good_states
  from state_vectors group by all),
r as (select epoch(strptime(regexp_extract(run_name, '(\\d{{8}}_\\d{{6}})', 1), '%Y%m%d_%H%M%S'))::BIGINT // 3600 * 3600 as hour,
    count(*) as responses, count(*) filter (where outcome = 'ok') as good_responses from routed group by all),
every as (select hour from s union select hour from r),
hours as (select unnest(range(min(hour), max(hour) + 1, 3600)) as hour from every),
j as (select hour, coalesce(documents, 0) as documents, max_delay_seconds, coalesce(states, 0) as states, coalesce(good_states, 0) as good_states,
  coalesce(responses, 0) as responses, coalesce(good_responses, 0) as good_responses from hours left join s using (hour) left join r using (hour))
select to_timestamp(hour) at time zone 'UTC' as hour_start, * exclude (hour), coalesce(max_delay_seconds >= 3600, true) as late,
  good_states * 1000 <= states * 995 as flights_failing, good_responses * 1000 <= responses * 995 as weather_failing from j"""

# Spherical triangle of start, storm and end of the path, with half-angle sines against rounding.
STORM_AHEAD_WARNINGS = f"""with {pairs_cte()},
storms as (select distinct run_hour, country, city, lat, lon from stations where {_STORM}),
t as (select f.snapshot_time, f.icao24, s.country, s.city, s.lat, s.lon, f.velocity::DOUBLE * 60 / 6371000 as per_minute,
    {_hav('f.latitude::DOUBLE', 'f.longitude::DOUBLE', 's.lat', 's.lon')} / 6371 as away,
    atan2(sin(radians(s.lon - f.longitude::DOUBLE)) * cos(radians(s.lat)),
      cos(radians(f.latitude::DOUBLE)) * sin(radians(s.lat))
      - sin(radians(f.latitude::DOUBLE)) * cos(radians(s.lat)) * cos(radians(s.lon - f.longitude::DOUBLE))) - radians(f.true_track::DOUBLE) as turn
  from flights f join hour_map using (snap_hour) join storms s on s.run_hour = station_hour
  where icao24 is not null and true_track is not null and velocity >= 0 and not on_ground),
a as (select *, per_minute * 60 as length, atan2(sin(away) * cos(turn), cos(away)) as nearest from t),
d as (select *, case when nearest >= 0 and nearest <= length then abs(asin(sin(away) * sin(turn))) else away end as beside,
  2 * asin(sqrt(least(1, sin((away - length) / 2) ** 2 + sin(away) * sin(length) * sin(turn / 2) ** 2))) as from_end from a),
k as (select *, 6371 * least(beside, from_end) as km,
  case when nearest >= 0 and nearest <= length then nearest when from_end < away then length else 0 end as angle from d)
select snapshot_time, icao24, country, city, lat, lon,
  arg_min(km, (round(km, 9), angle)) as distance_km,
  arg_min(case when angle > 0 then angle / per_minute else 0 end, (round(km, 9), angle)) as minutes_ahead
from k where km <= 50 group by all"""

_IMPACT = f"select {_EVENT_DATE} as date, country, city, count(*) as n, count(*) filter (where {_STORM}) as storm from enriched group by all"
_ON_TIME = f"""(select * from weather_reports where {_FILE_STAMP} // 3600 - (select min({_FILE_STAMP}) // 3600 from weather_reports) not between 6 and 11)"""

STORM_IMPACT_CORRECTION = f"""with before as (with {enriched_cte().replace("from weather_reports", f"from {_ON_TIME}")} {_IMPACT}),
after as ({_EN} {_IMPACT}),
sides as (select *, 1 as old from before union all select *, 0 from after),
sums as (select date, country, city, coalesce(sum(n) filter (where old = 1), 0) as old_count, coalesce(sum(n) filter (where old = 0), 0) as new_count,
  coalesce(sum(storm) filter (where old = 1), 0) as old_storm, coalesce(sum(storm) filter (where old = 0), 0) as new_storm from sides group by all)
select * from sums where old_count <> new_count or old_storm <> new_storm"""
