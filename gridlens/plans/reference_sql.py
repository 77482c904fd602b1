"""DuckDB SQL stating what the warehouse tables and reports contain.

The statements run over the raw inputs registered as views under their
table names (``balance_response``, ``generation_response``,
``market_response``, ``geo_regions``).  They re-derive every table from the
JSON text with DuckDB's own JSON functions, so they check the Spark jobs with
a second, independent engine.  Each constant is one complete query; the
shared pieces are common table expressions assembled below.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-02-01 00:00:00'"
"""Snapshot time of the single-run tables, as in the jobs' default."""


def _k(*parts: str) -> str:
    """Surrogate key: MD5 of the parts' text joined by '-', null as '<null>'."""
    return "md5(concat_ws('-', " + ", ".join(
        f"coalesce(cast({p} AS VARCHAR), '<null>')" for p in parts) + "))"


def _ts(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"


def _clean(expr: str) -> str:
    return f"nullif(trim({expr}, ' '), '')"


def _flag(expr: str) -> str:
    return f"CASE {expr} WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"


def _int(expr: str) -> str:
    return f"CAST(round(try_cast({expr} AS DOUBLE)) AS BIGINT)"


def _wall(expr: str) -> str:
    return f"try_cast(substr(trim({expr}), 1, 19) AS TIMESTAMP)"


def _pct(expr: str) -> str:
    return f"CAST(round(CAST(CAST(({expr}) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def _div(a: str, b: str) -> str:
    return (f"CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL WHEN ({b}) = 0 THEN 0.0 "
            f"ELSE ({a}) / ({b}) END")


_OK = "error_message IS NULL AND http_status_code BETWEEN 200 AND 299 AND raw_json IS NOT NULL"

_POINT = f"""
        {_wall("json_extract_string(p, '$.datetime')")} AS measured_at,
        try_cast(json_extract_string(p, '$.value') AS DOUBLE)"""

STG_GENERATION_BODY = f"""
    WITH loads AS (
        SELECT request_id, loaded_at, endpoint_name, time_trunc,
               try_cast(raw_json AS JSON) AS body
        FROM generation_response WHERE {_OK}),
    series AS (
        SELECT request_id, loaded_at, endpoint_name, time_trunc,
               unnest(json_extract(body, '$.included[*]')) AS s
        FROM loads WHERE json_type(body, '$.included') = 'ARRAY'),
    points AS (
        SELECT *, unnest(json_extract(s, '$.attributes.values[*]')) AS p
        FROM series WHERE json_type(s, '$.attributes.values') = 'ARRAY')
    SELECT request_id, loaded_at, endpoint_name, time_trunc,
        {_int("json_extract_string(s, '$.id')")} AS source_technology_id,
        {_clean("json_extract_string(s, '$.attributes.title')")} AS technology_name,
        {_clean("json_extract_string(s, '$.attributes.type')")} AS energy_group,
        {_flag("json_extract_string(s, '$.attributes.composite')")} AS is_composite,{_POINT} AS value_mwh,
        try_cast(json_extract_string(p, '$.percentage') AS DOUBLE) AS source_percentage
    FROM points"""


def _grouped_body(log: str, extra: str) -> str:
    return f"""
    WITH loads AS (
        SELECT request_id, loaded_at, endpoint_name, {extra} time_trunc,
               try_cast(raw_json AS JSON) AS body
        FROM {log} WHERE {_OK}),
    groups AS (
        SELECT *, unnest(json_extract(body, '$.included[*]')) AS g
        FROM loads WHERE json_type(body, '$.included') = 'ARRAY'),
    items AS (
        SELECT *, unnest(json_extract(g, '$.attributes.content[*]')) AS i
        FROM groups WHERE json_type(g, '$.attributes.content') = 'ARRAY'),
    points AS (
        SELECT *, unnest(json_extract(i, '$.attributes.values[*]')) AS p
        FROM items WHERE json_type(i, '$.attributes.values') = 'ARRAY')"""


STG_BALANCE_BODY = _grouped_body("balance_response", "geo_id,") + f"""
    SELECT request_id, loaded_at, endpoint_name, CAST(geo_id AS BIGINT) AS geo_id, time_trunc,
        json_extract_string(i, '$.id') AS balance_item_id,
        {_int("json_extract_string(i, '$.attributes.description')")} AS source_technology_id,
        {_clean("json_extract_string(i, '$.attributes.title')")} AS technology_name,
        {_clean("json_extract_string(g, '$.attributes.title')")} AS energy_group,
        {_flag("json_extract_string(i, '$.attributes.composite')")} AS is_composite,{_POINT} AS value_mwh,
        try_cast(json_extract_string(p, '$.percentage') AS DOUBLE) AS source_percentage
    FROM points"""

STG_MARKET_BODY = _grouped_body("market_response", "") + f"""
    SELECT request_id, loaded_at, endpoint_name, time_trunc,
        json_extract_string(i, '$.id') AS source_component_id,
        {_clean("json_extract_string(i, '$.attributes.title')")} AS component_name,
        {_clean("json_extract_string(g, '$.attributes.title')")} AS group_name,
        {_flag("json_extract_string(i, '$.attributes.composite')")} AS is_composite,{_POINT} AS value_eur_mwh,
        try_cast(json_extract_string(p, '$.percentage') AS DOUBLE) AS source_percentage
    FROM points"""

REF_ENERGY_CATEGORY_BODY = f"""
    SELECT {_k("energy_group")} AS energy_category_id, energy_group AS energy_category_name,
           coalesce(lower(energy_group) = 'renovable', FALSE) AS is_renewable
    FROM (SELECT energy_group FROM stg_balance UNION SELECT energy_group FROM stg_generation)"""

REF_TECHNOLOGY_BODY = f"""
    SELECT {_k("technology_name", "c.energy_category_id")} AS technology_id,
           source_technology_id, technology_name, c.energy_category_id, is_composite
    FROM (SELECT technology_name, energy_group, is_composite,
                 min(source_technology_id) AS source_technology_id
          FROM (SELECT technology_name, energy_group, is_composite, source_technology_id
                FROM stg_balance
                UNION ALL
                SELECT technology_name, energy_group, is_composite, source_technology_id
                FROM stg_generation)
          GROUP BY ALL) t
    JOIN ref_energy_category c ON t.energy_group = c.energy_category_name"""

REF_PRICE_COMPONENT_BODY = f"""
    SELECT {_k("component_name", "group_name")} AS component_id, source_component_id,
           component_name, group_name, is_composite
    FROM (SELECT DISTINCT source_component_id, component_name, group_name, is_composite
          FROM stg_market)"""

REF_REGIONS_BODY = """
    SELECT CAST(geo_id AS BIGINT) AS region_id, trim(geo_name, ' ') AS region_name,
           geo_type AS region_type
    FROM geo_regions"""


def _mapped_tech(alias: str) -> str:
    return f"""EXISTS (SELECT 1 FROM ref_technology r
                  WHERE r.technology_name = {alias}.technology_name
                    AND r.energy_category_id = {_k(f"{alias}.energy_group")}
                    AND r.source_technology_id IS NOT DISTINCT FROM {alias}.source_technology_id)"""


_TECH_ID = _k("technology_name", _k("energy_group"))

GENERATION_MEASUREMENTS_BODY = f"""
    SELECT {_k("technology_id", "time_trunc", _ts("measured_at"))} AS generation_id,
           technology_id, time_trunc, measured_at, value_mwh, source_percentage,
           request_id, loaded_at
    FROM (SELECT {_TECH_ID} AS technology_id, g.* FROM stg_generation g
          WHERE {_mapped_tech("g")}) m
    QUALIFY row_number() OVER (
        PARTITION BY technology_id, time_trunc, measured_at
        ORDER BY loaded_at DESC, request_id DESC, value_mwh DESC NULLS FIRST,
                 source_percentage DESC NULLS FIRST) = 1"""

BALANCE_MEASUREMENTS_BODY = f"""
    SELECT {_k("technology_id", "geo_id", "time_trunc", _ts("measured_at"))} AS balance_id,
           technology_id, geo_id AS region_id, time_trunc, measured_at, value_mwh,
           source_percentage, request_id, loaded_at
    FROM (SELECT {_TECH_ID} AS technology_id, b.* FROM stg_balance b
          WHERE b.geo_id IN (SELECT region_id FROM ref_regions) AND {_mapped_tech("b")}) m
    QUALIFY row_number() OVER (
        PARTITION BY technology_id, geo_id, time_trunc, measured_at
        ORDER BY loaded_at DESC, request_id DESC, value_mwh DESC NULLS FIRST,
                 source_percentage DESC NULLS FIRST) = 1"""

MARKET_MEASUREMENTS_BODY = f"""
    SELECT {_k("component_id", "time_trunc", _ts("measured_at"))} AS market_id,
           component_id, time_trunc, measured_at, value_eur_mwh, source_percentage,
           request_id, loaded_at
    FROM (SELECT {_k("component_name", "group_name")} AS component_id, s.* FROM stg_market s
          WHERE EXISTS (SELECT 1 FROM ref_price_component r
                        WHERE r.component_name = s.component_name
                          AND r.group_name = s.group_name)) m
    QUALIFY row_number() OVER (
        PARTITION BY component_id, time_trunc, measured_at
        ORDER BY loaded_at DESC, request_id DESC, value_eur_mwh DESC NULLS FIRST,
                 source_percentage DESC NULLS FIRST) = 1"""

TECHNOLOGY_SNAPSHOT_BODY = f"""
    SELECT technology_id, source_technology_id, technology_name, energy_category_id,
           is_composite, {_k("technology_id", _ts(AS_OF))} AS scd_id, {AS_OF} AS updated_at,
           {AS_OF} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
    FROM ref_technology"""

PRICE_COMPONENT_SNAPSHOT_BODY = f"""
    SELECT component_id, source_component_id, component_name, group_name, is_composite,
           {_k("source_component_id", _ts(AS_OF))} AS scd_id, {AS_OF} AS updated_at,
           {AS_OF} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
    FROM ref_price_component"""

DIM_REGION_BODY = "SELECT region_id, region_name, region_type FROM ref_regions"

DIM_TECHNOLOGY_BODY = """
    SELECT s.technology_id, s.technology_name, s.source_technology_id,
           c.energy_category_name, c.is_renewable, s.is_composite
    FROM technology_snapshot s JOIN ref_energy_category c USING (energy_category_id)
    WHERE s.valid_to IS NULL"""

DIM_PRICE_COMPONENT_BODY = """
    SELECT component_id, source_component_id, component_name, group_name, is_composite
    FROM price_component_snapshot WHERE valid_to IS NULL"""

DIM_DATE_BODY = """
    SELECT CAST(d AS DATE) AS date_id, CAST(year(d) AS INTEGER) AS year,
           CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(date_trunc('month', d) AS DATE) AS month_start_date,
           CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%b') AS month_name,
           CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month,
           strftime(d, '%Y-%m') AS year_month_label,
           CAST(day(d) AS INTEGER) AS day_of_month,
           CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name
    FROM range(DATE '2013-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)"""

_IN_CALENDAR = ("CAST(m.measured_at AS DATE) >= DATE '2013-01-01' "
                "AND CAST(m.measured_at AS DATE) < DATE '2030-12-31'")

FCT_GENERATION_BODY = f"""
    SELECT m.generation_id, CAST(m.measured_at AS DATE) AS date_id,
           CAST(date_trunc('month', m.measured_at) AS DATE) AS month_start_date,
           m.technology_id, m.time_trunc, m.measured_at, m.value_mwh AS generation_mwh,
           m.source_percentage AS generation_share,
           {_pct("m.source_percentage")} AS generation_share_pct, m.request_id, m.loaded_at
    FROM generation_measurements m JOIN dim_technology d ON m.technology_id = d.technology_id
    WHERE {_IN_CALENDAR}"""

FCT_BALANCE_BODY = f"""
    SELECT m.balance_id, CAST(m.measured_at AS DATE) AS date_id,
           CAST(date_trunc('month', m.measured_at) AS DATE) AS month_start_date,
           m.region_id, m.technology_id, m.time_trunc, m.measured_at,
           m.value_mwh AS balance_mwh, m.source_percentage AS balance_share,
           {_pct("m.source_percentage")} AS balance_share_pct, m.request_id, m.loaded_at
    FROM balance_measurements m
    JOIN dim_region r ON m.region_id = r.region_id
    JOIN dim_technology d ON m.technology_id = d.technology_id
    WHERE {_IN_CALENDAR}"""

FCT_MARKET_BODY = f"""
    SELECT m.market_id, CAST(m.measured_at AS DATE) AS date_id,
           CAST(date_trunc('month', m.measured_at) AS DATE) AS month_start_date,
           m.component_id, m.time_trunc, m.measured_at,
           m.value_eur_mwh AS market_component_eur_mwh, m.source_percentage AS market_share,
           {_pct("m.source_percentage")} AS market_share_pct, m.request_id, m.loaded_at
    FROM market_measurements m JOIN dim_price_component d ON m.component_id = d.component_id
    WHERE {_IN_CALENDAR}"""

MONTHLY_GENERATION_MIX_BODY = f"""
    SELECT {_k("month_start_date", "technology_id")} AS monthly_generation_mix_id,
           month_start_date, technology_id, generation_mwh, total_generation_mwh,
           {_div("generation_mwh", "total_generation_mwh")} AS generation_share,
           {_pct(_div("generation_mwh", "total_generation_mwh"))} AS generation_share_pct,
           loaded_at
    FROM (SELECT *, sum(generation_mwh) OVER (PARTITION BY month_start_date)
                    AS total_generation_mwh
          FROM (SELECT f.month_start_date, f.technology_id,
                       sum(f.generation_mwh) AS generation_mwh, max(f.loaded_at) AS loaded_at
                FROM fct_generation f JOIN dim_technology d ON f.technology_id = d.technology_id
                WHERE f.time_trunc = 'month' AND d.is_composite = FALSE
                GROUP BY ALL))"""

MONTHLY_BALANCE_REGION_BODY = f"""
    SELECT {_k("month_start_date", "region_id", "technology_id")} AS monthly_balance_region_id,
           month_start_date, region_id, technology_id, balance_mwh, total_region_balance_mwh,
           {_div("balance_mwh", "total_region_balance_mwh")} AS region_balance_share,
           {_pct(_div("balance_mwh", "total_region_balance_mwh"))} AS region_balance_share_pct,
           loaded_at
    FROM (SELECT *, sum(balance_mwh) OVER (PARTITION BY month_start_date, region_id)
                    AS total_region_balance_mwh
          FROM (SELECT f.month_start_date, f.region_id, f.technology_id,
                       sum(f.balance_mwh) AS balance_mwh, max(f.loaded_at) AS loaded_at
                FROM fct_balance f JOIN dim_technology d ON f.technology_id = d.technology_id
                WHERE f.time_trunc = 'month' AND d.is_composite = FALSE
                GROUP BY ALL))"""

MONTHLY_RENEWABLE_VS_PRICE_BODY = f"""
    WITH gen AS (
        SELECT f.month_start_date,
               sum(CASE WHEN d.is_renewable THEN f.generation_mwh ELSE 0.0 END) AS renewable_mwh,
               sum(f.generation_mwh) AS total_generation_mwh,
               max(f.loaded_at) AS generation_loaded_at
        FROM fct_generation f JOIN dim_technology d ON f.technology_id = d.technology_id
        WHERE f.time_trunc = 'month' AND d.is_composite = FALSE
        GROUP BY 1),
    price AS (
        SELECT f.month_start_date, avg(f.market_component_eur_mwh) AS market_price_eur_mwh,
               max(f.loaded_at) AS market_loaded_at
        FROM fct_market f JOIN dim_price_component d ON f.component_id = d.component_id
        WHERE f.time_trunc = 'month' AND lower(d.component_name) = 'mercado diario'
        GROUP BY 1),
    both_sides AS (
        SELECT *, {_div("renewable_mwh", "total_generation_mwh")} AS renewable_share
        FROM gen JOIN price USING (month_start_date)),
    with_pct AS (
        SELECT *, {_pct("renewable_share")} AS renewable_share_pct,
               lag({_pct("renewable_share")}) OVER (ORDER BY month_start_date) AS prev_pct,
               lag(market_price_eur_mwh) OVER (ORDER BY month_start_date) AS prev_price
        FROM both_sides)
    SELECT md5(strftime(month_start_date, '%Y-%m-%d')) AS monthly_renewable_vs_price_id,
           month_start_date, renewable_mwh, total_generation_mwh, renewable_share,
           renewable_share_pct, market_price_eur_mwh,
           renewable_share_pct - prev_pct AS renewable_share_pct_mom_change,
           market_price_eur_mwh - prev_price AS market_price_eur_mwh_mom_change,
           {_div("market_price_eur_mwh - prev_price", "prev_price")} AS market_price_mom_change,
           {_pct(_div("market_price_eur_mwh - prev_price", "prev_price"))}
               AS market_price_mom_change_pct,
           generation_loaded_at, market_loaded_at
    FROM with_pct"""

# Every table in dependency order, as (name, body).
_CHAIN = [
    ("stg_generation", STG_GENERATION_BODY),
    ("stg_balance", STG_BALANCE_BODY),
    ("stg_market", STG_MARKET_BODY),
    ("ref_energy_category", REF_ENERGY_CATEGORY_BODY),
    ("ref_technology", REF_TECHNOLOGY_BODY),
    ("ref_price_component", REF_PRICE_COMPONENT_BODY),
    ("ref_regions", REF_REGIONS_BODY),
    ("generation_measurements", GENERATION_MEASUREMENTS_BODY),
    ("balance_measurements", BALANCE_MEASUREMENTS_BODY),
    ("market_measurements", MARKET_MEASUREMENTS_BODY),
    ("technology_snapshot", TECHNOLOGY_SNAPSHOT_BODY),
    ("price_component_snapshot", PRICE_COMPONENT_SNAPSHOT_BODY),
    ("dim_region", DIM_REGION_BODY),
    ("dim_technology", DIM_TECHNOLOGY_BODY),
    ("dim_price_component", DIM_PRICE_COMPONENT_BODY),
    ("dim_date", DIM_DATE_BODY),
    ("fct_generation", FCT_GENERATION_BODY),
    ("fct_balance", FCT_BALANCE_BODY),
    ("fct_market", FCT_MARKET_BODY),
    ("monthly_generation_mix", MONTHLY_GENERATION_MIX_BODY),
    ("monthly_balance_region", MONTHLY_BALANCE_REGION_BODY),
    ("monthly_renewable_vs_price", MONTHLY_RENEWABLE_VS_PRICE_BODY),
]


def _with_chain(final: str) -> str:
    """A complete query: every chain table as a CTE, then ``final``."""
    ctes = ",\n".join(f"{name} AS ({body}\n)" for name, body in _CHAIN)
    return f"WITH {ctes}\n{final}"


def _table(name: str) -> str:
    return _with_chain(f"SELECT * FROM {name}")


STG_GENERATION = _table("stg_generation")
STG_BALANCE = _table("stg_balance")
STG_MARKET = _table("stg_market")
REF_ENERGY_CATEGORY = _table("ref_energy_category")
REF_TECHNOLOGY = _table("ref_technology")
REF_PRICE_COMPONENT = _table("ref_price_component")
REF_REGIONS = _table("ref_regions")
GENERATION_MEASUREMENTS = _table("generation_measurements")
BALANCE_MEASUREMENTS = _table("balance_measurements")
MARKET_MEASUREMENTS = _table("market_measurements")
TECHNOLOGY_SNAPSHOT = _table("technology_snapshot")
PRICE_COMPONENT_SNAPSHOT = _table("price_component_snapshot")
DIM_REGION = _table("dim_region")
DIM_TECHNOLOGY = _table("dim_technology")
DIM_PRICE_COMPONENT = _table("dim_price_component")
DIM_DATE = _table("dim_date")
FCT_GENERATION = _table("fct_generation")
FCT_BALANCE = _table("fct_balance")
FCT_MARKET = _table("fct_market")
MONTHLY_GENERATION_MIX = _table("monthly_generation_mix")
MONTHLY_BALANCE_REGION = _table("monthly_balance_region")
MONTHLY_RENEWABLE_VS_PRICE = _table("monthly_renewable_vs_price")

TABLES = {name: _table(name) for name, _ in _CHAIN}
"""Reference SQL of every warehouse table, by table name."""


# -- reports ----------------------------------------------------------------------

def _tech_match(alias: str) -> str:
    return _mapped_tech(alias)


MEASUREMENT_REJECTS = _with_chain(f"""
SELECT 'balance' AS feed, request_id, loaded_at, CAST(source_technology_id AS VARCHAR) AS series_id,
       technology_name AS name, energy_group AS group_name, geo_id, time_trunc, measured_at,
       value_mwh AS value, 'region' AS reason
FROM stg_balance b WHERE b.geo_id NOT IN (SELECT region_id FROM ref_regions)
UNION ALL
SELECT 'balance', request_id, loaded_at, CAST(source_technology_id AS VARCHAR), technology_name,
       energy_group, geo_id, time_trunc, measured_at, value_mwh, 'technology'
FROM stg_balance b WHERE b.geo_id IN (SELECT region_id FROM ref_regions) AND NOT {_tech_match("b")}
UNION ALL
SELECT 'generation', request_id, loaded_at, CAST(source_technology_id AS VARCHAR),
       technology_name, energy_group, CAST(NULL AS BIGINT), time_trunc, measured_at, value_mwh,
       'technology'
FROM stg_generation g WHERE NOT {_tech_match("g")}
UNION ALL
SELECT 'market', request_id, loaded_at, source_component_id, component_name, group_name,
       CAST(NULL AS BIGINT), time_trunc, measured_at, value_eur_mwh, 'component'
FROM stg_market s WHERE NOT EXISTS (SELECT 1 FROM ref_price_component r
                                    WHERE r.component_name = s.component_name
                                      AND r.group_name = s.group_name)""")

TECHNOLOGY_KEY_CONFLICTS = _with_chain("""
SELECT technology_id, any_value(technology_name) AS technology_name,
       any_value(energy_category_id) AS energy_category_id, count(*) AS records,
       list_sort(list(DISTINCT coalesce(CAST(is_composite AS VARCHAR), 'null'))) AS flags
FROM ref_technology GROUP BY technology_id HAVING count(*) > 1""")

COMPONENT_RENAMES = _with_chain("""
SELECT source_component_id,
       count(DISTINCT (coalesce(component_name, chr(0)) || chr(1) || coalesce(group_name, chr(0))))
           AS pairs,
       list_sort(list(DISTINCT component_name) FILTER (WHERE component_name IS NOT NULL))
           AS component_names,
       list_sort(list(DISTINCT component_id)) AS component_ids
FROM ref_price_component GROUP BY source_component_id
HAVING count(DISTINCT (coalesce(component_name, chr(0)) || chr(1) || coalesce(group_name, chr(0)))) > 1""")

VALUE_REVISIONS = _with_chain("""
SELECT source_technology_id, technology_name, time_trunc, measured_at,
       count(DISTINCT request_id) AS loads, count(DISTINCT value_mwh) AS "values",
       min(value_mwh) AS min_value, max(value_mwh) AS max_value,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM stg_generation WHERE measured_at IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT value_mwh) >= 2""")

REGION_COVERAGE_GAPS = _with_chain("""
SELECT r.region_id, CAST(m.month_start_date AS DATE) AS month_start_date
FROM ref_regions r,
     range(DATE '2018-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) m(month_start_date)
WHERE NOT EXISTS (SELECT 1 FROM balance_measurements b
                  WHERE b.time_trunc = 'month' AND b.region_id = r.region_id
                    AND CAST(date_trunc('month', b.measured_at) AS DATE)
                        = CAST(m.month_start_date AS DATE))""")

GENERATION_BALANCE_RECONCILIATION = _with_chain("""
SELECT coalesce(g.month_start_date, s.month_start_date) AS month_start_date,
       coalesce(g.technology_id, s.technology_id) AS technology_id,
       g.generation_mwh, s.system_balance_mwh,
       g.generation_mwh - s.system_balance_mwh AS difference_mwh
FROM monthly_generation_mix g
FULL OUTER JOIN (
    SELECT month_start_date, technology_id, sum(balance_mwh) AS system_balance_mwh
    FROM monthly_balance_region
    WHERE region_id IN (SELECT region_id FROM ref_regions WHERE region_type <> 'ccaa')
    GROUP BY ALL) s
  ON g.month_start_date = s.month_start_date AND g.technology_id = s.technology_id""")

_ALL_LOGS = """
    SELECT 'balance_response' AS source_name, request_id, loaded_at, source_url, endpoint_name,
           geo_id, time_trunc, start_date, end_date, http_status_code, error_message, raw_json
    FROM balance_response
    UNION ALL
    SELECT 'generation_response', request_id, loaded_at, source_url, endpoint_name,
           CAST(NULL AS VARCHAR), time_trunc, start_date, end_date, http_status_code,
           error_message, raw_json
    FROM generation_response
    UNION ALL
    SELECT 'market_response', request_id, loaded_at, source_url, endpoint_name,
           CAST(NULL AS VARCHAR), time_trunc, start_date, end_date, http_status_code,
           error_message, raw_json
    FROM market_response"""

BRONZE_SCAN = _ALL_LOGS

_IS_OK = ("coalesce(error_message IS NULL AND http_status_code BETWEEN 200 AND 299 "
          "AND raw_json IS NOT NULL, FALSE)")

INGEST_SUMMARY = f"""
SELECT source_name, CAST(loaded_at AS DATE) AS load_date, count(*) AS requests,
       count(*) FILTER (WHERE {_IS_OK}) AS succeeded,
       count(*) FILTER (WHERE NOT {_IS_OK}) AS failed,
       CAST(coalesce(sum(octet_length(encode(raw_json))), 0) AS BIGINT) AS payload_bytes
FROM ({_ALL_LOGS}) GROUP BY ALL"""

FAILED_REQUEST_REPORT = f"""
SELECT source_name, endpoint_name, geo_id, time_trunc, start_date, end_date,
       count(DISTINCT request_id) AS attempts,
       arg_max(http_status_code, (loaded_at, request_id)) AS last_status,
       arg_max(error_message, (loaded_at, request_id)) AS last_error,
       max(loaded_at) AS last_loaded_at
FROM ({_ALL_LOGS})
GROUP BY ALL HAVING NOT bool_or({_IS_OK})"""

RENEWABLE_PRICE_FIT = _with_chain("""
SELECT count(*) AS months,
       CASE WHEN count(*) >= 2 AND var_pop(renewable_share) > 0
            THEN regr_slope(market_price_eur_mwh, renewable_share) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(renewable_share) > 0
            THEN regr_intercept(market_price_eur_mwh, renewable_share) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(renewable_share) > 0
            THEN regr_r2(market_price_eur_mwh, renewable_share) END AS r_squared
FROM monthly_renewable_vs_price
WHERE renewable_share IS NOT NULL AND market_price_eur_mwh IS NOT NULL""")

_PLAN_WINDOWS = """(VALUES ('2018-01-01T00:00', '2019-12-31T23:59'),
                           ('2020-01-01T00:00', '2021-12-31T23:59'),
                           ('2022-01-01T00:00', '2023-12-31T23:59'),
                           ('2024-01-01T00:00', '2025-12-31T23:59')) w(start_date, end_date)"""

REQUEST_PLAN = f"""
SELECT 'balance_electrico' AS endpoint_name, CAST(geo_id AS VARCHAR) AS geo_id,
       geo_type AS geo_limit, 'month' AS time_trunc, start_date, end_date
FROM geo_regions, {_PLAN_WINDOWS}
UNION ALL
SELECT e.endpoint_name, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), 'month', start_date,
       end_date
FROM (VALUES ('estructura_generacion'), ('componentes_precio_cierre')) e(endpoint_name),
     {_PLAN_WINDOWS}"""

PENDING_REQUESTS = f"""
SELECT p.* FROM ({REQUEST_PLAN}) p
WHERE NOT EXISTS (
    SELECT 1 FROM ({_ALL_LOGS}) l
    WHERE {_IS_OK.replace("error_message", "l.error_message")
           .replace("http_status_code", "l.http_status_code").replace("raw_json", "l.raw_json")}
      AND l.endpoint_name = p.endpoint_name AND l.time_trunc = p.time_trunc
      AND l.start_date = p.start_date AND l.end_date = p.end_date
      AND l.geo_id IS NOT DISTINCT FROM p.geo_id)"""

# -- checks -----------------------------------------------------------------------

CHECK_SOURCE_FRESHNESS = f"""
SELECT source_name, max(loaded_at) AS max_loaded_at,
       CAST(epoch_us({AS_OF}) - epoch_us(max(loaded_at)) AS DOUBLE) / 3.6e9 AS age_hours,
       CASE WHEN (epoch_us({AS_OF}) - epoch_us(max(loaded_at))) / 3.6e9 > 48 THEN 'error'
            WHEN (epoch_us({AS_OF}) - epoch_us(max(loaded_at))) / 3.6e9 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM ({_ALL_LOGS}) GROUP BY source_name"""

CHECK_BRONZE_NOT_NULL = f"""
SELECT source_name AS table_name, request_id, c AS column_name
FROM (SELECT source_name, request_id, unnest([
        CASE WHEN request_id IS NULL THEN 'request_id' END,
        CASE WHEN loaded_at IS NULL THEN 'loaded_at' END,
        CASE WHEN source_url IS NULL THEN 'source_url' END,
        CASE WHEN endpoint_name IS NULL THEN 'endpoint_name' END,
        CASE WHEN time_trunc IS NULL THEN 'time_trunc' END,
        CASE WHEN start_date IS NULL THEN 'start_date' END,
        CASE WHEN end_date IS NULL THEN 'end_date' END,
        CASE WHEN source_name = 'balance_response' AND geo_id IS NULL THEN 'geo_id' END,
        CASE WHEN error_message IS NULL AND http_status_code BETWEEN 200 AND 299
                  AND raw_json IS NULL THEN 'raw_json' END]) AS c
      FROM ({_ALL_LOGS}))
WHERE c IS NOT NULL"""

CHECK_REQUEST_ID_UNIQUE = f"""
SELECT source_name AS table_name, request_id, count(*) AS records
FROM ({_ALL_LOGS}) WHERE request_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES = _with_chain("""
SELECT model_name, column_name, value, count(*) AS records FROM (
  SELECT 'stg_balance' AS model_name, 'energy_group' AS column_name, energy_group AS value
  FROM stg_balance
  WHERE energy_group NOT IN ('Renovable', 'No-Renovable', 'Demanda', 'Almacenamiento')
  UNION ALL
  SELECT 'stg_balance', 'time_trunc', time_trunc FROM stg_balance
  WHERE time_trunc NOT IN ('hour', 'day', 'month', 'year')
  UNION ALL
  SELECT 'stg_generation', 'energy_group', energy_group FROM stg_generation
  WHERE energy_group NOT IN ('Renovable', 'No-Renovable', 'Generación total')
  UNION ALL
  SELECT 'stg_generation', 'time_trunc', time_trunc FROM stg_generation
  WHERE time_trunc NOT IN ('hour', 'day', 'month', 'year')
  UNION ALL
  SELECT 'stg_market', 'group_name', group_name FROM stg_market
  WHERE group_name NOT IN ('Servicios-ajuste', 'Precio total', 'Energia', 'Mercados',
                           'Servicios-pagos')
  UNION ALL
  SELECT 'stg_market', 'time_trunc', time_trunc FROM stg_market
  WHERE time_trunc NOT IN ('hour', 'day', 'month', 'year'))
GROUP BY ALL""")

CHECK_STAGING_GRAIN_UNIQUE = _with_chain("""
SELECT 'stg_balance' AS model_name, request_id, balance_item_id AS series_id, geo_id,
       time_trunc, measured_at, count(*) AS records
FROM stg_balance GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'stg_generation', request_id, CAST(source_technology_id AS VARCHAR),
       CAST(NULL AS BIGINT), time_trunc, measured_at, count(*)
FROM stg_generation GROUP BY request_id, source_technology_id, time_trunc, measured_at
HAVING count(*) > 1
UNION ALL
SELECT 'stg_market', request_id, source_component_id, CAST(NULL AS BIGINT), time_trunc,
       measured_at, count(*)
FROM stg_market GROUP BY request_id, source_component_id, time_trunc, measured_at
HAVING count(*) > 1""")

CHECK_UNIQUE_GRAIN = _with_chain("""
SELECT 'balance_measurements' AS model_name, technology_id AS series_id, region_id, time_trunc,
       measured_at, count(*) AS records
FROM balance_measurements GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'generation_measurements', technology_id, CAST(NULL AS BIGINT), time_trunc,
       measured_at, count(*)
FROM generation_measurements GROUP BY technology_id, time_trunc, measured_at
HAVING count(*) > 1
UNION ALL
SELECT 'market_measurements', component_id, CAST(NULL AS BIGINT), time_trunc, measured_at,
       count(*)
FROM market_measurements GROUP BY component_id, time_trunc, measured_at HAVING count(*) > 1""")

CHECK_NO_FUTURE_DATES = _with_chain(f"""
SELECT 'balance_measurements' AS model_name, balance_id AS record_id, measured_at, loaded_at
FROM balance_measurements WHERE measured_at > {AS_OF} OR loaded_at > {AS_OF}
UNION ALL
SELECT 'generation_measurements', generation_id, measured_at, loaded_at
FROM generation_measurements WHERE measured_at > {AS_OF} OR loaded_at > {AS_OF}
UNION ALL
SELECT 'market_measurements', market_id, measured_at, loaded_at
FROM market_measurements WHERE measured_at > {AS_OF} OR loaded_at > {AS_OF}""")

CHECK_REFERENTIAL_INTEGRITY = _with_chain("""
SELECT 'generation_measurements' AS model_name, 'technology_id' AS invalid_key,
       technology_id AS key_value
FROM generation_measurements m
WHERE NOT EXISTS (SELECT 1 FROM ref_technology r WHERE r.technology_id = m.technology_id)
UNION ALL
SELECT 'balance_measurements', 'technology_id', technology_id FROM balance_measurements m
WHERE NOT EXISTS (SELECT 1 FROM ref_technology r WHERE r.technology_id = m.technology_id)
UNION ALL
SELECT 'balance_measurements', 'region_id', CAST(region_id AS VARCHAR)
FROM balance_measurements m
WHERE NOT EXISTS (SELECT 1 FROM ref_regions r WHERE r.region_id = m.region_id)
UNION ALL
SELECT 'market_measurements', 'component_id', component_id FROM market_measurements m
WHERE NOT EXISTS (SELECT 1 FROM ref_price_component r WHERE r.component_id = m.component_id)""")


def _orphans(model: str, col: str, dim: str, key: str, cast: str = "") -> str:
    value = f"CAST(f.{col} AS VARCHAR)" if cast else f"f.{col}"
    return f"""
SELECT '{model}' AS model_name, '{col}' AS column_name, {value} AS key_value,
       count(*) AS records
FROM {model} f
WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{col})
GROUP BY ALL"""


CHECK_FACT_RELATIONSHIPS = _with_chain(" UNION ALL ".join([
    _orphans("fct_generation", "technology_id", "dim_technology", "technology_id"),
    _orphans("fct_balance", "technology_id", "dim_technology", "technology_id"),
    _orphans("fct_balance", "region_id", "dim_region", "region_id", cast="yes"),
    _orphans("fct_market", "component_id", "dim_price_component", "component_id"),
    _orphans("fct_generation", "date_id", "dim_date", "date_id", cast="yes"),
    _orphans("fct_balance", "date_id", "dim_date", "date_id", cast="yes"),
    _orphans("fct_market", "date_id", "dim_date", "date_id", cast="yes"),
]))


def _share_violations(model: str, id_col: str, share: str) -> str:
    return f"""
SELECT '{model}' AS model_name, {id_col} AS record_id, {share} AS share,
       {share}_pct AS share_pct
FROM {model}
WHERE ({share} IS NOT NULL AND NOT {share} BETWEEN 0 AND 1)
   OR ({share}_pct IS NOT NULL AND NOT {share}_pct BETWEEN 0 AND 100)"""


CHECK_SHARE_BETWEEN = _with_chain(" UNION ALL ".join([
    _share_violations("fct_balance", "balance_id", "balance_share"),
    _share_violations("fct_generation", "generation_id", "generation_share"),
    _share_violations("fct_market", "market_id", "market_share"),
]))

def _replay(loads: str, catalog: str, identity: str, key: str) -> str:
    """History after one snapshot run per load month, from the catalog of every run.

    A version is a stretch of consecutive runs whose catalog holds the same
    row; it opens at the first run of the stretch and closes at the next run.
    """
    return _with_chain(f"""
, runs AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of) AS run_no
    FROM (SELECT DISTINCT CAST(date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS TIMESTAMP)
                 AS as_of
          FROM ({loads}))),
catalog AS ({catalog}),
islands AS (
    SELECT c.*, r.run_no,
           r.run_no - row_number() OVER (PARTITION BY {identity} ORDER BY r.run_no) AS island
    FROM catalog c JOIN runs r USING (as_of)),
versions AS (
    SELECT {identity}, min(run_no) AS first_run, max(run_no) AS last_run
    FROM islands GROUP BY {identity}, island)
SELECT {identity}, {_k(key, _ts("f.as_of"))} AS scd_id, f.as_of AS updated_at,
       f.as_of AS valid_from, nx.as_of AS valid_to
FROM versions v JOIN runs f ON f.run_no = v.first_run
LEFT JOIN runs nx ON nx.run_no = v.last_run + 1""")


TECHNOLOGY_HISTORY_REPLAY = _replay(
    "SELECT loaded_at FROM balance_response UNION ALL SELECT loaded_at FROM generation_response",
    f"""
    SELECT r.as_of, {_k("s.technology_name", _k("s.energy_group"))} AS technology_id,
           min(s.source_technology_id) AS source_technology_id, s.technology_name,
           {_k("s.energy_group")} AS energy_category_id, s.is_composite
    FROM runs r
    JOIN (SELECT technology_name, energy_group, is_composite, source_technology_id, loaded_at
          FROM stg_balance
          UNION ALL
          SELECT technology_name, energy_group, is_composite, source_technology_id, loaded_at
          FROM stg_generation) s ON s.loaded_at < r.as_of
    WHERE s.energy_group IS NOT NULL
    GROUP BY r.as_of, s.technology_name, s.energy_group, s.is_composite""",
    "technology_id, source_technology_id, technology_name, energy_category_id, is_composite",
    "technology_id")

PRICE_COMPONENT_HISTORY_REPLAY = _replay(
    "SELECT loaded_at FROM market_response",
    f"""
    SELECT DISTINCT r.as_of, {_k("s.component_name", "s.group_name")} AS component_id,
           s.source_component_id, s.component_name, s.group_name, s.is_composite
    FROM runs r JOIN stg_market s ON s.loaded_at < r.as_of""",
    "component_id, source_component_id, component_name, group_name, is_composite",
    "source_component_id")


def _late(feed: str, table: str, key: str, series: str, value: str, candidates: str) -> str:
    return f"""
SELECT '{feed}' AS feed, m.{key} AS record_id, m.{series} AS series_id, m.time_trunc,
       m.measured_at, f.first_loaded_at, f.first_value, m.loaded_at AS kept_loaded_at,
       m.{value} AS kept_value,
       CAST(datediff('day', CAST(m.measured_at AS DATE), CAST(m.loaded_at AS DATE)) AS INTEGER)
           AS days_after
FROM {table} m
JOIN (SELECT {key}, min(loaded_at) AS first_loaded_at,
             arg_min_null({value}, (loaded_at, request_id, {value} IS NOT NULL,
                                    coalesce({value}, 0))) AS first_value
      FROM ({candidates}) GROUP BY {key}) f USING ({key})
WHERE m.loaded_at > m.measured_at + INTERVAL 365 DAY
  AND m.{value} IS DISTINCT FROM f.first_value"""


_LATE_ROWS = " UNION ALL ".join([
    _late("generation", "generation_measurements", "generation_id", "technology_id", "value_mwh",
          f"""SELECT {_k(_TECH_ID, "time_trunc", _ts("measured_at"))} AS generation_id,
                     loaded_at, request_id, value_mwh
              FROM stg_generation g WHERE {_mapped_tech("g")}"""),
    _late("balance", "balance_measurements", "balance_id", "technology_id", "value_mwh",
          f"""SELECT {_k(_TECH_ID, "geo_id", "time_trunc", _ts("measured_at"))} AS balance_id,
                     loaded_at, request_id, value_mwh
              FROM stg_balance b
              WHERE b.geo_id IN (SELECT region_id FROM ref_regions) AND {_mapped_tech("b")}"""),
    _late("market", "market_measurements", "market_id", "component_id", "value_eur_mwh",
          f"""SELECT {_k(_k("component_name", "group_name"), "time_trunc", _ts("measured_at"))}
                         AS market_id, loaded_at, request_id, value_eur_mwh
              FROM stg_market s
              WHERE EXISTS (SELECT 1 FROM ref_price_component r
                            WHERE r.component_name = s.component_name
                              AND r.group_name = s.group_name)"""),
])

LATE_CORRECTIONS = _with_chain(_LATE_ROWS)

LATE_CORRECTION_SUMMARY = _with_chain(f"""
, late AS ({_LATE_ROWS})
SELECT feed, CAST(date_trunc('month', kept_loaded_at) AS DATE) AS load_month,
       count(*) AS corrections, count(DISTINCT series_id) AS series,
       CAST(median(days_after) AS DOUBLE) AS median_days_after,
       max(days_after) AS max_days_after
FROM late GROUP BY ALL""")

GENERATION_YEAR_OVER_YEAR = _with_chain(f"""
SELECT m.month_start_date, m.technology_id, m.generation_mwh,
       p.generation_mwh AS previous_year_mwh,
       m.generation_mwh - p.generation_mwh AS change_mwh,
       {_pct(_div("m.generation_mwh - p.generation_mwh", "p.generation_mwh"))} AS change_pct,
       m.generation_share_pct AS share_pct, p.generation_share_pct AS previous_year_share_pct
FROM monthly_generation_mix m
LEFT JOIN monthly_generation_mix p
  ON p.technology_id = m.technology_id
 AND p.month_start_date = CAST(m.month_start_date - INTERVAL 12 MONTH AS DATE)""")

HOURLY_DEMAND_PROFILE = _with_chain("""
SELECT region_id, technology_id, month_start_date,
       CAST(hour(measured_at) AS INTEGER) AS hour_of_day, count(*) AS points,
       avg(balance_mwh) AS avg_mwh, min(balance_mwh) AS min_mwh, max(balance_mwh) AS max_mwh
FROM fct_balance
WHERE time_trunc = 'hour'
  AND technology_id IN (SELECT technology_id FROM dim_technology
                        WHERE energy_category_name = 'Demanda' AND is_composite = FALSE)
  AND region_id IN (SELECT region_id FROM dim_region WHERE region_type <> 'ccaa')
GROUP BY ALL""")

MONTHLY_PRICE_BREAKDOWN = _with_chain(f"""
, paired AS (
    SELECT f.month_start_date, f.component_id, f.market_component_eur_mwh, d.component_name,
           d.group_name, d.is_composite
    FROM (SELECT DISTINCT market_id, month_start_date, component_id, market_component_eur_mwh
          FROM fct_market WHERE time_trunc = 'month') f
    JOIN (SELECT component_id, min(component_name) AS component_name, min(group_name) AS group_name,
                 min(is_composite) AS is_composite FROM dim_price_component GROUP BY 1) d
    ON f.component_id = d.component_id),
final AS (
    SELECT month_start_date, avg(market_component_eur_mwh) AS final_price_eur_mwh
    FROM paired WHERE group_name = 'Precio total' AND is_composite GROUP BY 1),
parts AS (
    SELECT month_start_date, component_id, any_value(component_name) AS component_name,
           any_value(group_name) AS group_name, count(*) AS points,
           avg(market_component_eur_mwh) AS price_eur_mwh
    FROM paired WHERE is_composite = FALSE GROUP BY 1, 2)
SELECT p.month_start_date, p.component_id, p.component_name, p.group_name, p.points,
       p.price_eur_mwh, f.final_price_eur_mwh,
       {_div("p.price_eur_mwh", "f.final_price_eur_mwh")} AS share_of_final,
       {_pct(_div("p.price_eur_mwh", "f.final_price_eur_mwh"))} AS share_of_final_pct
FROM parts p LEFT JOIN final f USING (month_start_date)""")


REPORTS = {
    "measurement_rejects": MEASUREMENT_REJECTS,
    "technology_key_conflicts": TECHNOLOGY_KEY_CONFLICTS,
    "component_renames": COMPONENT_RENAMES,
    "value_revisions": VALUE_REVISIONS,
    "region_coverage_gaps": REGION_COVERAGE_GAPS,
    "generation_balance_reconciliation": GENERATION_BALANCE_RECONCILIATION,
    "failed_request_report": FAILED_REQUEST_REPORT,
    "renewable_price_fit": RENEWABLE_PRICE_FIT,
    "bronze_scan": BRONZE_SCAN,
    "ingest_summary": INGEST_SUMMARY,
    "request_plan": REQUEST_PLAN,
    "pending_requests": PENDING_REQUESTS,
    "check_source_freshness": CHECK_SOURCE_FRESHNESS,
    "check_bronze_not_null": CHECK_BRONZE_NOT_NULL,
    "check_request_id_unique": CHECK_REQUEST_ID_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_staging_grain_unique": CHECK_STAGING_GRAIN_UNIQUE,
    "check_unique_grain": CHECK_UNIQUE_GRAIN,
    "check_no_future_dates": CHECK_NO_FUTURE_DATES,
    "check_referential_integrity": CHECK_REFERENTIAL_INTEGRITY,
    "check_fact_relationships": CHECK_FACT_RELATIONSHIPS,
    "check_share_between": CHECK_SHARE_BETWEEN,
    "technology_history_replay": TECHNOLOGY_HISTORY_REPLAY,
    "price_component_history_replay": PRICE_COMPONENT_HISTORY_REPLAY,
    "late_corrections": LATE_CORRECTIONS,
    "late_correction_summary": LATE_CORRECTION_SUMMARY,
    "generation_year_over_year": GENERATION_YEAR_OVER_YEAR,
    "hourly_demand_profile": HOURLY_DEMAND_PROFILE,
    "monthly_price_breakdown": MONTHLY_PRICE_BREAKDOWN,
}
"""Reference SQL of the reports and checks, by query name."""
