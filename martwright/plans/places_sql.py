"""DuckDB SQL equivalents of :mod:`martwright.plans.places`. Fuzzy matching uses brute-force pairwise comparison."""

from __future__ import annotations

from martwright.plans.common_sql import finite_or_null, qualify_first_per_key
from martwright.plans.loads_sql import LOAD_GEOLOCATION

POINTS = f"""
SELECT src_pos, geolocation_zip_code_prefix AS zip_code, {finite_or_null("geolocation_lat")} AS lat,
       {finite_or_null("geolocation_lng")} AS lng, geolocation_city AS city, geolocation_state AS state
FROM raw_geolocation
"""

DEDUPE_GEOLOCATION_ROWS = f"""
SELECT min(src_pos) AS src_pos, zip_code, lat AS geolatitud, lng AS geolongitud, city, state, count(*) AS n_copies
FROM ({POINTS}) GROUP BY ALL
"""

AUDIT_COORDINATES = f"""
SELECT src_pos, zip_code, if(lat > 5, -lat, lat) AS geolatitud, if(lng > 0, -lng, lng) AS geolongitud,
       coalesce(lat > 5, false) AS lat_flipped, coalesce(lng > 0, false) AS lng_flipped,
       coalesce(geolongitud < -73 OR geolongitud > -34 OR geolatitud < -33, false) AS out_of_bounds
FROM ({POINTS}) WHERE lat_flipped OR lng_flipped OR out_of_bounds
"""


def _edit_distance(left: str, right: str) -> str:
    """Case-insensitive edit distance in code points. DuckDB counts bytes, so each character is mapped to one byte."""
    alphabet = f"list_sort(list_distinct(string_split(lower({left} || {right}), '')))"
    ascii_chars = "(SELECT string_agg(chr(code::INT), '' ORDER BY code) FROM range(1, 128) t(code))"
    encoded = (
        f"translate(lower({expr}), array_to_string({alphabet}, ''), {ascii_chars})"
        for expr in (left, right)
    )
    return f"levenshtein({', '.join(encoded)})::INT"


MATCH_PLACES_FUZZY = f"""
WITH spellings AS (
    SELECT DISTINCT state, city, nome FROM ({POINTS}) JOIN raw_states ON state = sigla WHERE city IS NOT NULL
),
pairs AS (SELECT *, place[len(nome) + 2:] AS listed FROM spellings JOIN gazetteer ON starts_with(place, nome || ',')),
best AS (
    SELECT *, {_edit_distance("city", "listed")} AS distance FROM pairs
    QUALIFY distance <= 3 AND row_number() OVER (PARTITION BY state, city ORDER BY distance, place) = 1
)
SELECT state, city, place, distance, latitude, longitude FROM spellings LEFT JOIN best USING (state, city)
"""


def _spelling_key(expr: str) -> str:
    return f"trim(regexp_replace(strip_accents(lower({expr})), '[^a-z0-9]+', ' ', 'g'))"


NORMALIZE_CITY_NAMES = f"""
WITH spellings AS (
    SELECT state, city, {_spelling_key("city")} AS city_key, count(*) AS n_rows
    FROM (
        SELECT customer_state, customer_city FROM raw_customers
        UNION ALL SELECT seller_state, seller_city FROM raw_sellers
    ) t(state, city)
    WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY ALL
)
SELECT state, city, city_key,
       if(city_key = '', city, first(city) OVER (PARTITION BY state, city_key ORDER BY n_rows DESC, city))
           AS standard_city,
       n_rows
FROM spellings
"""

CLUSTER_CITY_SPELLINGS = f"""
WITH RECURSIVE uses AS (
    SELECT state, city, zip_code, count(*) AS n FROM ({POINTS})
    WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY ALL
),
spellings AS (SELECT state, city, sum(n)::BIGINT AS n_rows FROM uses GROUP BY ALL),
neighbours AS (SELECT DISTINCT state, a.city AS one, b.city AS other FROM uses a JOIN uses b USING (state, zip_code)),
links AS MATERIALIZED (SELECT * FROM neighbours WHERE {_edit_distance("one", "other")} <= 2),
reached(state, city, member) AS (
    SELECT state, city, city FROM spellings
    UNION SELECT r.state, r.city, l.other FROM reached r JOIN links l ON l.state = r.state AND l.one = r.member
),
clusters AS (
    SELECT r.state, r.city, first(s.city ORDER BY n_rows DESC, s.city) AS cluster_city, count(*) AS cluster_size
    FROM reached r JOIN spellings s ON s.state = r.state AND s.city = r.member GROUP BY r.state, r.city
)
SELECT * FROM spellings JOIN clusters USING (state, city)
"""

ZIP_LOCATION_AUDIT = f"""
WITH signed AS (SELECT zip_code, if(lat > 5, -lat, lat) AS lat, -abs(lng) AS lng FROM ({POINTS})),
middles AS (
    SELECT zip_code, count(*) AS n_points, median(lat) AS median_lat, median(lng) AS median_lng
    FROM signed WHERE lat BETWEEN -33 AND 5 AND lng BETWEEN -73 AND -34 GROUP BY zip_code
)
SELECT * EXCLUDE (city, state_name) REPLACE (coalesce(n_points, 0) AS n_points), 2 * 6371 * asin(sqrt(
           pow(sin((radians(median_lat) - radians(geolatitud)) / 2), 2)
           + cos(radians(geolatitud)) * cos(radians(median_lat))
             * pow(sin((radians(median_lng) - radians(geolongitud)) / 2), 2)
       )) AS off_by_km
FROM ({LOAD_GEOLOCATION}) LEFT JOIN middles USING (zip_code)
"""

ADDRESS_MISMATCHES = f"""
WITH typed(table_name, zip_code, typed_state, typed_city) AS (
    SELECT 'raw_customers', customer_zip_code_prefix, customer_state, customer_city FROM raw_customers
    UNION ALL SELECT 'raw_sellers', seller_zip_code_prefix, seller_state, seller_city FROM raw_sellers
),
places AS (SELECT zip_code, state, city FROM ({POINTS}) JOIN raw_states ON sigla = state {qualify_first_per_key("zip_code")})
SELECT *, CASE WHEN typed_state != state THEN 'state'
               WHEN {_spelling_key("typed_city")} != {_spelling_key("city")} THEN 'city' END AS differs_in,
       count(*) AS n_rows
FROM typed JOIN places USING (zip_code) WHERE differs_in IS NOT NULL GROUP BY ALL
"""
