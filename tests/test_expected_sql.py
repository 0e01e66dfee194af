"""Each exact job against its DuckDB statement, on the small tables and on
the tables with NULLs, repeats and repeated keys."""

import pytest

from orchard.plans import cars, census, cultivars, duckdb_sql, films, passengers, plays, quality, rentals, streams

CASES = [
    (films.film_rating_stats, duckdb_sql.FILM_RATING_STATS),
    (films.top_films_by_raters, duckdb_sql.TOP_FILMS_BY_RATERS),
    (films.user_film_history, duckdb_sql.USER_FILM_HISTORY),
    (films.genre_rating_summary, duckdb_sql.GENRE_RATING_SUMMARY),
    (films.user_rating_activity, duckdb_sql.USER_RATING_ACTIVITY),
    (films.rater_retention_by_cohort, duckdb_sql.RATER_RETENTION),
    (rentals.rental_feature_drift, duckdb_sql.RENTAL_FEATURE_DRIFT),
    (films.unify_film_ids, duckdb_sql.UNIFIED_FILM_RATINGS),
    (films.ingest_film_ratings, duckdb_sql.LATEST_VALID_RATINGS),
    (films.parse_film_catalog, duckdb_sql.FILM_CATALOG),
    (plays.ingest_artist_plays, duckdb_sql.LATEST_VALID_PLAYS),
    (plays.most_played_artists, duckdb_sql.MOST_PLAYED_ARTISTS),
    (plays.similar_artists, duckdb_sql.SIMILAR_ARTISTS),
    (plays.user_listening_history, duckdb_sql.USER_LISTENING_HISTORY),
    (plays.play_weight_zscore, duckdb_sql.PLAY_WEIGHT_ZSCORE),
    (cars.ingest_car_listings, duckdb_sql.CLEAN_CAR_LISTINGS),
    (cars.car_price_by_make, duckdb_sql.CAR_PRICE_BY_MAKE),
    (cars.price_engine_size_elastic_net, duckdb_sql.PRICE_ENGINE_SIZE_ELASTIC_NET),
    (census.ingest_census_people, duckdb_sql.CLEAN_CENSUS_PEOPLE),
    (census.income_rate_by_category, duckdb_sql.INCOME_RATE_BY_CATEGORY),
    (census.category_index_census, duckdb_sql.CATEGORY_INDEX_CENSUS),
    (census.income_label_index, duckdb_sql.INCOME_LABEL_INDEX),
    (census.one_hot_census, duckdb_sql.ONE_HOT_CENSUS),
    (passengers.ingest_voyage_passengers, duckdb_sql.CLEAN_VOYAGE_PASSENGERS),
    (passengers.passenger_group_profile, duckdb_sql.PASSENGER_GROUP_PROFILE),
    (rentals.ingest_rental_days, duckdb_sql.LATEST_RENTAL_DAYS),
    (rentals.rental_monthly_totals, duckdb_sql.RENTAL_MONTHLY_TOTALS),
    (rentals.describe_rental_days, duckdb_sql.DESCRIBE_RENTAL_DAYS),
    (rentals.rental_correlation_matrix, duckdb_sql.RENTAL_CORRELATION_MATRIX),
    (rentals.rental_temp_ols, duckdb_sql.RENTAL_TEMP_OLS),
    (cultivars.parse_cultivar_lines, duckdb_sql.CULTIVAR_LINES),
    (cultivars.parse_cultivar_svm, duckdb_sql.CULTIVAR_SVM),
    (quality.missing_value_profile, duckdb_sql.MISSING_VALUE_PROFILE),
    (quality.cleaning_row_counts, duckdb_sql.CLEANING_ROW_COUNTS),
]

STREAM_CASES = [
    (streams.stream_ingest_film_ratings, duckdb_sql.LATEST_VALID_RATINGS),
    (streams.stream_daily_film_ratings, duckdb_sql.DAILY_FILM_RATINGS),
    (streams.stream_user_rating_totals, duckdb_sql.USER_RATING_TOTALS),
    (streams.stream_artist_play_totals, duckdb_sql.ARTIST_PLAY_TOTALS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, sf_odd, same_rows, job, sql):
    same_rows(job(spark, sf_odd), sql, sf_odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_small_tables(spark, sf_small, same_rows, job, sql):
    same_rows(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_result_matches_sql(spark, sf_odd, same_rows, job, sql):
    same_rows(job(spark, sf_odd), sql, sf_odd)
