"""DuckDB SQL stating what the rating reports return.

Each constant states what the report of the same name returns, over views
named after the raw tables. Tests compare the Spark results with them.
"""

_RATED = """
WITH films_d AS (SELECT DISTINCT film_id, title, genres FROM films),
ratings AS (
  SELECT DISTINCT r.user_id, r.film_id, r.rating, r.rated_at
  FROM film_ratings r
  WHERE r.rating IS NOT NULL AND r.film_id IN (SELECT film_id FROM films_d)),
titled AS (
  SELECT film_id,
         CASE WHEN regexp_matches(trim(title), ' \\(([0-9]{4})\\)$')
              THEN trim(regexp_replace(trim(title), ' \\(([0-9]{4})\\)$', ''))
              ELSE trim(title) END AS title,
         CASE WHEN regexp_matches(trim(title), ' \\(([0-9]{4})\\)$')
              THEN CAST(regexp_extract(trim(title), ' \\(([0-9]{4})\\)$', 1) AS INTEGER) END AS year
  FROM (SELECT DISTINCT film_id, title FROM films_d)),
users AS (
  SELECT user_id, avg(rating) AS mean_rating, count(*) AS rating_count FROM ratings GROUP BY user_id)
"""

POPULAR_FILMS_SQL = _RATED + """
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, title) AS INTEGER) AS rank, title, rating_count
FROM (SELECT t.title, count(*) AS rating_count FROM ratings r JOIN titled t USING (film_id) GROUP BY t.title)
ORDER BY rating_count DESC, title LIMIT 10
"""

HIGHLY_RATED_BREAKDOWN_SQL = _RATED + """
SELECT CAST(row_number() OVER (ORDER BY high_count DESC, title) AS INTEGER) AS rank, *
FROM (SELECT t.title, count(*) AS high_count,
             nullif(count_if(rating = 5.0), 0) AS at_5,
             nullif(count_if(rating = 4.5), 0) AS at_4_5,
             nullif(count_if(rating = 4.0), 0) AS at_4
      FROM ratings r JOIN titled t USING (film_id) WHERE rating >= 4.0 GROUP BY t.title)
ORDER BY high_count DESC, title LIMIT 10
"""

MOST_ACTIVE_USERS_SQL = _RATED + """
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, user_id) AS INTEGER) AS rank, user_id, rating_count
FROM users ORDER BY rating_count DESC, user_id LIMIT 10
"""

TOP_USERS_BY_MEAN_SQL = _RATED + """
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, user_id) AS INTEGER) AS rank,
       user_id, mean_rating, rating_count
FROM users ORDER BY mean_rating DESC, user_id LIMIT 10
"""

USER_ACTIVITY_REPORT_SQL = _RATED + """
(SELECT 'by_count' AS list, user_id, mean_rating, rating_count FROM users
 ORDER BY rating_count DESC, user_id LIMIT 10)
UNION ALL
(SELECT 'by_mean' AS list, user_id, mean_rating, rating_count FROM users
 ORDER BY mean_rating DESC, user_id LIMIT 10)
"""

RATING_DISTRIBUTION_SQL = _RATED + """
SELECT rating, count(*) AS rating_count FROM ratings GROUP BY rating
"""

MOST_COMMON_RATING_SQL = _RATED + """
SELECT rating, count(*) AS rating_count FROM ratings GROUP BY rating
ORDER BY rating_count DESC, rating LIMIT 1
"""

GENRE_RATING_DISTRIBUTION_SQL = _RATED + """
, genres AS (
  SELECT DISTINCT film_id, g AS genre
  FROM (SELECT film_id, unnest(string_split(genres, '|')) AS g FROM films_d WHERE genres IS NOT NULL)
  WHERE length(g) > 0)
SELECT g.genre, r.rating, count(*) AS rating_count
FROM ratings r JOIN genres g USING (film_id) GROUP BY g.genre, r.rating
"""

FILM_TITLES_SQL = _RATED + """
SELECT film_id, title, year FROM titled
"""

FILM_GENRES_SQL = """
SELECT DISTINCT film_id, g AS genre
FROM (SELECT film_id, unnest(string_split(genres, '|')) AS g FROM films WHERE genres IS NOT NULL)
WHERE length(g) > 0
"""

RATINGS_LOAD_CLEAN_SQL = _RATED + """
SELECT r.film_id, t.title, t.year, r.user_id, r.rating, r.rated_at
FROM (SELECT DISTINCT * FROM film_ratings) r JOIN titled t USING (film_id)
"""

GENRE_MEAN_RATING_SQL = _RATED + """
, genres AS (
  SELECT DISTINCT film_id, g AS genre
  FROM (SELECT film_id, unnest(string_split(genres, '|')) AS g FROM films_d WHERE genres IS NOT NULL)
  WHERE length(g) > 0)
SELECT g.genre, avg(r.rating) AS mean_rating, count(*) AS rating_count
FROM ratings r JOIN genres g USING (film_id) GROUP BY g.genre
"""

RATINGS_BY_YEAR_SQL = _RATED + """
SELECT CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS year, count(*) AS rating_count,
       avg(rating) AS mean_rating
FROM ratings GROUP BY 1
"""

FILM_RECEPTION_BY_YEAR_SQL = _RATED + """
SELECT film_id, title, rated_year, rating_count, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY film_id ORDER BY rated_year) AS mean_change
FROM (SELECT film_id, CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS rated_year,
             count(*) AS rating_count, avg(rating) AS mean_rating
      FROM ratings GROUP BY 1, 2)
JOIN titled USING (film_id)
"""

USER_GENRE_AFFINITY_SQL = _RATED + """
, genres AS (
  SELECT DISTINCT film_id, g AS genre
  FROM (SELECT film_id, unnest(string_split(genres, '|')) AS g FROM films_d WHERE genres IS NOT NULL)
  WHERE length(g) > 0)
SELECT r.user_id, g.genre, count(*) AS rating_count, avg(r.rating) AS mean_rating,
       avg(r.rating) - any_value(u.mean_rating) AS mean_offset
FROM ratings r JOIN genres g USING (film_id) JOIN users u USING (user_id)
GROUP BY r.user_id, g.genre
"""

FILMS_LIKED_TOGETHER_SQL = """
WITH likes AS (SELECT DISTINCT user_id, film_id FROM film_ratings
               WHERE rating >= 4 AND NOT isnan(rating) AND film_id IN (SELECT film_id FROM films)),
pairs AS (SELECT a.film_id, b.film_id AS other_id, count(*) AS users
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.film_id <> b.film_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY users DESC, other_id) AS rank FROM pairs)
SELECT film_id, rank, other_id, (SELECT any_value(title) FROM films WHERE films.film_id = other_id) AS other_title, users
FROM ranked WHERE rank <= 10
"""
