"""The expected results of the exact jobs, stated as DuckDB SQL over the raw
tables registered as views under their names. The tests run each statement
beside its Spark job and compare the results."""

from __future__ import annotations

_WS = r"[ \t\r\n\x0B\f]"


def _strip(expr: str) -> str:
    """White space removed at both ends, as ``strip_blanks`` does."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(expr: str) -> str:
    """A finite double parsed from stripped text, else NULL."""
    x = f"TRY_CAST({_strip(expr)} AS DOUBLE)"
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


# Valid ratings and the latest rating per (user, film).
RATINGS_CTE = """
valid_ratings AS (
    SELECT r.user_id, r.film_id, r.rating, r.rated_at
    FROM film_ratings r
    WHERE r.user_id BETWEEN 1 AND 2147483647
      AND r.film_id BETWEEN 1 AND 2147483647
      AND r.film_id IN (SELECT film_id FROM films)
      AND r.rating IS NOT NULL AND r.rating BETWEEN 0.5 AND 5.0
),
clean_ratings AS (
    SELECT CAST(user_id AS INTEGER) AS user_id, CAST(film_id AS INTEGER) AS film_id, rating, rated_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, film_id ORDER BY rated_at DESC, rating DESC) AS rn
        FROM valid_ratings
    )
    WHERE rn = 1
)"""

LATEST_VALID_RATINGS = f"""
WITH {RATINGS_CTE}
SELECT user_id, film_id, rating, rated_at FROM clean_ratings
"""

UNIFIED_FILM_RATINGS = rf"""
WITH {RATINGS_CTE},
titles AS (
    SELECT film_id, lower(regexp_replace({_strip('title')}, '\s+', ' ', 'g')) AS title
    FROM films WHERE film_id BETWEEN 1 AND 2147483647
),
kept AS (
    SELECT film_id, min(film_id) OVER (PARTITION BY title) AS kept_id
    FROM titles WHERE regexp_matches(title, '\([0-9]{{4}}\)$')
),
unified AS (
    SELECT c.user_id, CAST(coalesce(k.kept_id, c.film_id) AS INTEGER) AS film_id, c.rating, c.rated_at
    FROM clean_ratings c LEFT JOIN kept k ON k.film_id = c.film_id
)
SELECT * FROM unified
QUALIFY row_number() OVER (PARTITION BY user_id, film_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

FILM_RATING_STATS = f"""
WITH {RATINGS_CTE}
SELECT c.film_id, {_strip('f.title')} AS title, count(*) AS n_ratings, avg(c.rating) AS mean_rating,
       stddev_samp(c.rating) AS stddev_rating, min(c.rating) AS min_rating, max(c.rating) AS max_rating
FROM clean_ratings c JOIN films f ON f.film_id = c.film_id
GROUP BY c.film_id, f.title
"""

TOP_FILMS_BY_RATERS = f"""
WITH {RATINGS_CTE},
per_film AS (SELECT film_id, count(*) AS n_raters, avg(rating) AS mean_rating FROM clean_ratings GROUP BY film_id),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY n_raters DESC, film_id) AS INTEGER) AS rank FROM per_film)
SELECT r.rank, r.film_id, {_strip('f.title')} AS title, r.n_raters, r.mean_rating
FROM ranked r JOIN films f ON f.film_id = r.film_id
WHERE r.rank <= 10
"""

USER_FILM_HISTORY = f"""
WITH {RATINGS_CTE},
mine AS (SELECT * FROM clean_ratings WHERE user_id = (SELECT min(user_id) FROM clean_ratings))
SELECT CAST(row_number() OVER (ORDER BY m.rating DESC, m.rated_at DESC, m.film_id) AS INTEGER) AS rank,
       m.film_id, {_strip('f.title')} AS title, f.genres, m.rating, m.rated_at
FROM mine m JOIN films f ON f.film_id = m.film_id
"""

GENRE_RATING_SUMMARY = f"""
WITH {RATINGS_CTE},
genres AS (
    SELECT DISTINCT film_id, {_strip('g')} AS genre
    FROM films, unnest(string_split(genres, '|')) AS t(g)
)
SELECT g.genre, count(DISTINCT c.film_id) AS n_films, count(*) AS n_ratings, avg(c.rating) AS mean_rating
FROM clean_ratings c JOIN genres g ON g.film_id = c.film_id
WHERE g.genre <> '(no genres listed)' AND g.genre <> ''
GROUP BY g.genre
"""

USER_RATING_ACTIVITY = f"""
WITH {RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM clean_ratings GROUP BY user_id
"""

_DISTINCT_VALID_EVENTS = """
events AS (SELECT DISTINCT user_id, film_id, rating, rated_at FROM film_ratings WHERE rating BETWEEN 0.5 AND 5.0)"""

DAILY_FILM_RATINGS = f"""
WITH {_DISTINCT_VALID_EVENTS}
SELECT film_id, CAST(rated_at AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM events GROUP BY film_id, CAST(rated_at AS DATE)
"""

USER_RATING_TOTALS = f"""
WITH {_DISTINCT_VALID_EVENTS}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM events GROUP BY user_id
"""

RATER_RETENTION = """
WITH months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month
                FROM film_ratings WHERE rating BETWEEN 0.5 AND 5.0),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
active AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS n_active
           FROM months JOIN cohorts USING (user_id) GROUP BY ALL)
SELECT cohort_month, months_since, n_active, cohort_size, n_active / cohort_size AS retention
FROM active JOIN sizes USING (cohort_month)
"""

FILM_CATALOG = f"""
SELECT film_id, {_strip('title')} AS title,
       CAST(NULLIF(regexp_extract({_strip('title')}, '\\((\\d{{4}})\\)$', 1), '') AS INTEGER) AS year,
       CASE WHEN {_strip('genres')} = '(no genres listed)' THEN CAST([] AS VARCHAR[])
            ELSE list_transform(string_split(genres, '|'), lambda x: {_strip('x')}) END AS genres
FROM films
"""

PLAYS_CTE = """
clean_plays AS (
    SELECT CAST(user_id AS INTEGER) AS user_id, CAST(artist_id AS INTEGER) AS artist_id, max(weight) AS weight
    FROM artist_plays
    WHERE user_id BETWEEN 1 AND 2147483647 AND artist_id BETWEEN 1 AND 2147483647
      AND artist_id IN (SELECT artist_id FROM artists) AND weight >= 0
    GROUP BY user_id, artist_id
)"""

LATEST_VALID_PLAYS = f"""
WITH {PLAYS_CTE}
SELECT user_id, artist_id, weight FROM clean_plays
"""

MOST_PLAYED_ARTISTS = f"""
WITH {PLAYS_CTE},
per_artist AS (SELECT artist_id, CAST(sum(weight) AS BIGINT) AS total_weight, count(*) AS n_listeners
               FROM clean_plays GROUP BY artist_id),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY total_weight DESC, artist_id) AS INTEGER) AS rank FROM per_artist)
SELECT r.rank, r.artist_id, {_strip('a.name')} AS name, r.total_weight, r.n_listeners
FROM ranked r JOIN artists a ON a.artist_id = r.artist_id
WHERE r.rank <= 10
"""

SIMILAR_ARTISTS = f"""
WITH {PLAYS_CTE},
listeners AS (SELECT artist_id, count(*) AS n FROM clean_plays GROUP BY artist_id),
shared AS (SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS n_shared
           FROM clean_plays a JOIN clean_plays b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY ALL),
scored AS (SELECT s.*, n_shared / (l.n + o.n - n_shared) AS similarity
           FROM shared s JOIN listeners l USING (artist_id) JOIN listeners o ON o.artist_id = similar_artist_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id) AS INTEGER) AS rank
           FROM scored)
SELECT r.artist_id, r.rank, r.similar_artist_id, {_strip('a.name')} AS similar_name, r.n_shared, r.similarity
FROM ranked r JOIN artists a ON a.artist_id = r.similar_artist_id
WHERE r.rank <= 10
"""

USER_LISTENING_HISTORY = f"""
WITH {PLAYS_CTE},
mine AS (SELECT * FROM clean_plays WHERE user_id = (SELECT min(user_id) FROM clean_plays))
SELECT CAST(row_number() OVER (ORDER BY m.weight DESC, m.artist_id) AS INTEGER) AS rank,
       m.artist_id, {_strip('a.name')} AS name, m.weight
FROM mine m JOIN artists a ON a.artist_id = m.artist_id
"""

PLAY_WEIGHT_ZSCORE = """
WITH s AS (SELECT avg(weight) AS m, stddev_samp(weight) AS sd FROM artist_plays)
SELECT p.user_id, p.artist_id, p.weight, s.m AS mean_weight, s.sd AS stddev_weight,
       CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (p.weight - s.m) / s.sd END AS weight_scaled
FROM artist_plays p, s
"""

ARTIST_PLAY_TOTALS = f"""
WITH {PLAYS_CTE}
SELECT CAST(c.artist_id AS BIGINT) AS artist_id, {_strip('a.name')} AS name,
       count(*) AS n_listeners, CAST(sum(c.weight) AS BIGINT) AS total_weight
FROM clean_plays c JOIN artists a ON a.artist_id = c.artist_id
GROUP BY c.artist_id, a.name
"""


def _car_missing(c: str) -> str:
    s = _strip(c)
    return f"(CASE WHEN {s} IN ('?', '') OR lower({s}) = 'nan' THEN NULL ELSE {s} END)"


_CAR_CATEGORIES = ["make", "num_of_doors", "body_style", "drive_wheels", "num_of_cylinders"]
_CAR_NUMBERS = ["wheel_base", "curb_weight", "engine_size", "horsepower", "peak_rpm", "price"]
_CAR_COLUMNS = _CAR_CATEGORIES + _CAR_NUMBERS

CARS_CTE = f"""
typed_cars AS (
    SELECT listing_id,
           {', '.join(f"lower({_car_missing(c)}) AS {c}" for c in _CAR_CATEGORIES)},
           {', '.join(f"{_number(_car_missing(c))} AS {c}" for c in _CAR_NUMBERS)}
    FROM (SELECT DISTINCT * FROM car_listings)
),
clean_cars AS (
    SELECT * FROM typed_cars WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _CAR_COLUMNS)}
)"""

CLEAN_CAR_LISTINGS = f"""
WITH {CARS_CTE}
SELECT listing_id, {', '.join(_CAR_COLUMNS)} FROM clean_cars
"""

CAR_PRICE_BY_MAKE = f"""
WITH {CARS_CTE}
SELECT make, count(*) AS n, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM clean_cars GROUP BY make
"""

PRICE_ENGINE_SIZE_ELASTIC_NET = f"""
WITH {CARS_CTE},
m AS (SELECT count(*) AS n, avg(engine_size) AS mx, avg(price) AS my, stddev_pop(engine_size) AS sx,
             stddev_pop(price) AS sy, covar_pop(engine_size, price) AS cxy FROM clean_cars),
fit AS (
    SELECT n, mx, my,
           CASE WHEN sx = 0 OR sy = 0 THEN NULL
                ELSE sign(cxy / (sx * sy)) * greatest(abs(cxy / (sx * sy)) - (1.0 / sy) * 0.8, 0)
                     / (1 + (1.0 / sy) * 0.2) * sy / sx END AS slope
    FROM m
),
line AS (SELECT n, slope, my - slope * mx AS intercept FROM fit)
SELECT line.n, line.slope, line.intercept,
       1 - sum(power(c.price - (line.slope * c.engine_size + line.intercept), 2))
           / (line.n * var_pop(c.price)) AS r2,
       sqrt(sum(power(c.price - (line.slope * c.engine_size + line.intercept), 2)) / line.n) AS rmse
FROM clean_cars c, line
GROUP BY line.n, line.slope, line.intercept
"""

_CENSUS_NUMBERS = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
_CENSUS_CATEGORIES = ["workclass", "education", "marital_status", "occupation", "relationship", "race",
                      "gender", "native_country"]
_CENSUS_COLUMNS = ["age", "workclass", "education", "education_num", "marital_status", "occupation",
                   "relationship", "race", "gender", "capital_gain", "capital_loss", "hours_per_week",
                   "native_country", "income"]


def _census_value(c: str) -> str:
    s = f"NULLIF({_strip(c)}, '?')"
    if c in _CENSUS_NUMBERS:
        x = f"TRY_CAST({s} AS DOUBLE)"
        return f"(CASE WHEN isfinite({x}) THEN {x} END) AS {c}"
    if c == "income":
        return f"regexp_replace({s}, '\\.$', '') AS {c}"
    return f"{s} AS {c}"


CENSUS_CTE = f"""
typed_census AS (
    SELECT person_id, {', '.join(_census_value(c) for c in _CENSUS_COLUMNS)}
    FROM (SELECT DISTINCT * FROM census_people)
),
clean_census AS (
    SELECT * FROM typed_census WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _CENSUS_COLUMNS)}
)"""

CLEAN_CENSUS_PEOPLE = f"""
WITH {CENSUS_CTE}
SELECT person_id, {', '.join(_CENSUS_COLUMNS)} FROM clean_census
"""

_CENSUS_LONG = f"""
census_long AS (
    SELECT person_id, income, column_name, value
    FROM clean_census UNPIVOT (value FOR column_name IN ({', '.join(_CENSUS_CATEGORIES)}))
)"""

INCOME_RATE_BY_CATEGORY = f"""
WITH {CENSUS_CTE}, {_CENSUS_LONG}
SELECT column_name, value, count(*) AS n, count(*) FILTER (WHERE income = '>50K') AS n_high,
       count(*) FILTER (WHERE income = '>50K') / count(*) AS share_high
FROM census_long GROUP BY column_name, value
"""

_CENSUS_INDEX = """
census_index AS (
    SELECT column_name, value, count(*) AS n,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS idx
    FROM census_long GROUP BY column_name, value
)"""

CATEGORY_INDEX_CENSUS = f"""
WITH {CENSUS_CTE}, {_CENSUS_LONG}, {_CENSUS_INDEX}
SELECT column_name, value, n, idx FROM census_index
"""

INCOME_LABEL_INDEX = f"""
WITH {CENSUS_CTE}
SELECT income, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, income) - 1 AS INTEGER) AS idx
FROM clean_census GROUP BY income
"""

ONE_HOT_CENSUS = f"""
WITH {CENSUS_CTE}, {_CENSUS_LONG}, {_CENSUS_INDEX},
widths AS (SELECT column_name, CAST(count(*) AS INTEGER) AS width FROM census_index GROUP BY column_name)
SELECT l.person_id, l.column_name, w.width, i.idx AS slot
FROM census_long l
JOIN census_index i ON i.column_name = l.column_name AND i.value = l.value
JOIN widths w ON w.column_name = l.column_name
"""


def _passenger_missing(c: str) -> str:
    return f"NULLIF(NULLIF({_strip(c)}, ''), '?')"


PASSENGERS_CTE = f"""
typed_passengers AS (
    SELECT passenger_id,
           {', '.join(f"(CASE WHEN isfinite(TRY_CAST({_passenger_missing(c)} AS DOUBLE)) THEN TRY_CAST({_passenger_missing(c)} AS DOUBLE) END) AS {c}" for c in ['survived', 'pclass', 'age', 'fare'])},
           lower({_passenger_missing('sex')}) AS sex,
           upper({_passenger_missing('embarked')}) AS embarked
    FROM (SELECT DISTINCT * FROM voyage_passengers)
),
clean_passengers AS (
    SELECT * FROM typed_passengers
    WHERE survived IS NOT NULL AND pclass IS NOT NULL AND age IS NOT NULL AND fare IS NOT NULL
      AND sex IS NOT NULL AND embarked IS NOT NULL
)"""

CLEAN_VOYAGE_PASSENGERS = f"""
WITH {PASSENGERS_CTE}
SELECT passenger_id, survived, pclass, age, fare, sex, embarked FROM clean_passengers
"""

PASSENGER_GROUP_PROFILE = f"""
WITH {PASSENGERS_CTE},
overall AS (SELECT avg(survived) AS s, avg(age) AS a, avg(fare) AS f FROM clean_passengers)
SELECT p.pclass, p.sex, count(*) AS n, avg(p.survived) AS survival_rate, avg(p.age) AS mean_age,
       avg(p.fare) AS mean_fare, any_value(o.s) AS all_survival_rate, any_value(o.a) AS all_mean_age,
       any_value(o.f) AS all_mean_fare
FROM clean_passengers p, overall o
GROUP BY p.pclass, p.sex
"""

_RENTAL_COLUMNS = ["record_id", "station_id", "dteday", "season", "yr", "mnth", "holiday", "weekday",
                   "workingday", "weathersit", "temp", "atemp", "hum", "windspeed", "casual", "registered", "cnt"]

RENTALS_CTE = f"""
clean_rentals AS (
    SELECT {', '.join(_RENTAL_COLUMNS)}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, dteday ORDER BY record_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM rental_days)
    )
    WHERE rn = 1
)"""

LATEST_RENTAL_DAYS = f"""
WITH {RENTALS_CTE}
SELECT * FROM clean_rentals
"""

_DRIFTING = ["season", "mnth", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp", "hum", "windspeed", "cnt"]

RENTAL_FEATURE_DRIFT = f"""
WITH {RENTALS_CTE},
cells AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, yr, CAST({c} AS DOUBLE) AS x FROM clean_rentals" for c in _DRIFTING)}),
shares AS (
    SELECT feature, yr, x,
           count(*) FILTER (yr = 0) OVER upto / count(*) FILTER (yr = 0) OVER whole AS old_share,
           count(*) FILTER (yr = 1) OVER upto / count(*) FILTER (yr = 1) OVER whole AS new_share
    FROM cells WHERE yr IN (0, 1) AND x IS NOT NULL AND NOT isnan(x)
    WINDOW upto AS (PARTITION BY feature ORDER BY x), whole AS (PARTITION BY feature)
)
SELECT feature, count(*) FILTER (yr = 0) AS n_old, count(*) FILTER (yr = 1) AS n_new,
       avg(x) FILTER (yr = 0) AS mean_old, avg(x) FILTER (yr = 1) AS mean_new, max(abs(old_share - new_share)) AS drift
FROM shares GROUP BY feature
"""

RENTAL_MONTHLY_TOTALS = f"""
WITH {RENTALS_CTE}
SELECT station_id, CAST(date_trunc('month', dteday) AS DATE) AS month, count(*) AS n_days,
       CAST(sum(cnt) AS BIGINT) AS total_cnt, CAST(sum(casual) AS BIGINT) AS total_casual,
       CAST(sum(registered) AS BIGINT) AS total_registered, avg(temp) AS mean_temp
FROM clean_rentals GROUP BY station_id, CAST(date_trunc('month', dteday) AS DATE)
"""

_DESCRIBED = ["season", "yr", "mnth", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp",
              "hum", "windspeed", "casual", "registered", "cnt"]

DESCRIBE_RENTAL_DAYS = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS {c} FROM rental_days)"""
    for c in _DESCRIBED
)

_CORRELATED = ["season", "yr", "mnth", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp",
               "hum", "windspeed", "cnt"]


def _corr_pair(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    diag = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({a}, {b})))"
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count(*) FILTER (WHERE {both}) < 2
              OR var_pop({a}) FILTER (WHERE {both}) = 0
              OR var_pop({b}) FILTER (WHERE {both}) = 0 THEN NULL
            ELSE {diag} END AS corr
FROM clean_rentals"""


RENTAL_CORRELATION_MATRIX = f"WITH {RENTALS_CTE}\n" + "\nUNION ALL\n".join(
    _corr_pair(a, b) for a in _CORRELATED for b in _CORRELATED
)

RENTAL_TEMP_OLS = f"""
WITH {RENTALS_CTE},
m AS (SELECT count(*) AS n, avg(temp) AS mx, avg(cnt) AS my, var_pop(temp) AS vx, covar_pop(temp, cnt) AS cxy
      FROM clean_rentals),
line AS (SELECT n, CASE WHEN vx = 0 THEN NULL ELSE cxy / vx END AS slope, mx, my FROM m)
SELECT line.n, line.slope, line.my - line.slope * line.mx AS intercept,
       1 - sum(power(r.cnt - (line.slope * r.temp + line.my - line.slope * line.mx), 2))
           / (line.n * var_pop(r.cnt)) AS r2,
       sqrt(sum(power(r.cnt - (line.slope * r.temp + line.my - line.slope * line.mx), 2)) / line.n) AS rmse
FROM clean_rentals r, line
GROUP BY line.n, line.slope, line.mx, line.my
"""

CULTIVAR_LINES = """
WITH f AS (
    SELECT line_id, string_split(regexp_replace(line, '[ \\t\\r\\n]+$', ''), ',') AS fields FROM cultivar_lines
),
typed AS (
    SELECT line_id, fields, TRY_CAST(fields[1] AS INTEGER) AS label,
           list_transform(fields[2:14], lambda x: CASE WHEN isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END) AS features
    FROM f
)
SELECT line_id, label, features
FROM typed
WHERE len(fields) = 14 AND label IN (1, 2, 3)
  AND len(list_filter(features, lambda x: x IS NULL)) = 0
"""

CULTIVAR_SVM = f"""
WITH t AS (
    SELECT line_id, regexp_split_to_array({_strip('line')}, '[ \\t]+') AS tokens
    FROM cultivar_svm WHERE {_strip('line')} <> ''
)
SELECT line_id, TRY_CAST(tokens[1] AS DOUBLE) AS label,
       list_transform(generate_series(1, 13), lambda i: coalesce(list_first(list_transform(
           list_filter(tokens[2:], lambda tok: TRY_CAST(split_part(tok, ':', 1) AS INTEGER) = i),
           lambda tok: TRY_CAST(split_part(tok, ':', 2) AS DOUBLE))), 0.0)) AS features
FROM t
"""

_PROFILED = {
    "car_listings": ["symboling", "normalized_losses", "make", "fuel_type", "aspiration", "num_of_doors",
                     "body_style", "drive_wheels", "engine_location", "wheel_base", "length", "width", "height",
                     "curb_weight", "engine_type", "num_of_cylinders", "engine_size", "fuel_system", "bore",
                     "stroke", "compression_ratio", "horsepower", "peak_rpm", "city_mpg", "highway_mpg", "price"],
    "census_people": ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                      "occupation", "relationship", "race", "gender", "capital_gain", "capital_loss",
                      "hours_per_week", "native_country", "income"],
    "voyage_passengers": ["survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare",
                          "cabin", "embarked"],
}

MISSING_VALUE_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {_strip(c)} = '?') AS n_sentinel,
       count(*) FILTER (WHERE {_strip(c)} = '') AS n_empty,
       count(*) FILTER (WHERE lower({_strip(c)}) = 'nan') AS n_nan
FROM {t}"""
    for t, cols in _PROFILED.items()
    for c in cols
)

CLEANING_ROW_COUNTS = f"""
WITH {CARS_CTE}, {CENSUS_CTE}, {PASSENGERS_CTE}
SELECT 'car_listings' AS table_name, (SELECT count(*) FROM car_listings) AS n_raw,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM car_listings)) AS n_distinct,
       (SELECT count(*) FROM clean_cars) AS n_clean
UNION ALL
SELECT 'census_people', (SELECT count(*) FROM census_people),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM census_people)), (SELECT count(*) FROM clean_census)
UNION ALL
SELECT 'voyage_passengers', (SELECT count(*) FROM voyage_passengers),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM voyage_passengers)), (SELECT count(*) FROM clean_passengers)
"""
