"""DuckDB SQL stating what the music queries return, where SQL can state it; the tests compare."""

ARTISTS_MISSING_TAGS_SQL = """
SELECT DISTINCT artist_id, name FROM artists
WHERE artist_id NOT IN (SELECT artist_id FROM artist_pages WHERE kind = 'tags' AND html IS NOT NULL)
"""

TOP_ARTISTS_BY_PLAYS_SQL = """
WITH plays AS (SELECT DISTINCT * FROM artist_plays),
tot AS (SELECT a.artist_id, a.name, sum(p.weight) AS total_weight
        FROM plays p JOIN (SELECT DISTINCT artist_id, name FROM artists) a USING (artist_id)
        GROUP BY a.artist_id, a.name)
SELECT CAST(row_number() OVER (ORDER BY total_weight DESC, artist_id) AS INTEGER) AS rank,
       artist_id, name, CAST(total_weight AS BIGINT) AS total_weight
FROM tot ORDER BY total_weight DESC, artist_id LIMIT 10
"""

RESOLVE_PREFERENCE_NAMES_SQL = """
WITH chosen AS (SELECT DISTINCT user_id, subject FROM preferences WHERE kind = 'artist'),
names AS (SELECT name, count(*) AS c, min(artist_id) AS id FROM artists GROUP BY name)
SELECT user_id, subject,
       CASE WHEN c IS NULL THEN 'missing' WHEN c = 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       CASE WHEN c = 1 THEN id END AS artist_id
FROM chosen LEFT JOIN names ON subject = name
"""

_SUPPORT = """
WITH plays AS (SELECT DISTINCT * FROM artist_plays),
u AS (SELECT user_id FROM plays GROUP BY user_id HAVING count(*) > 10),
a AS (SELECT artist_id FROM plays GROUP BY artist_id HAVING count(*) > 10),
ms AS (SELECT * FROM plays
       WHERE user_id IN (SELECT user_id FROM u) AND artist_id IN (SELECT artist_id FROM a))
"""

MIN_SUPPORT_FILTER_SQL = _SUPPORT + """
SELECT user_id, artist_id, weight FROM ms
"""

SCALE_INTERACTIONS_SQL = _SUPPORT + """
, names AS (SELECT name, count(*) AS c, min(artist_id) AS artist_id FROM artists GROUP BY name),
prefs AS (SELECT DISTINCT * FROM preferences WHERE kind = 'artist'),
chosen AS (
  SELECT p.user_id, n.artist_id,
         CASE p.rating WHEN 'okay' THEN 3 WHEN 'good' THEN 4 WHEN 'great' THEN 5 WHEN 'amazing' THEN 6 END AS value
  FROM prefs p JOIN names n ON p.subject = n.name AND n.c = 1),
r AS (
  SELECT user_id, artist_id, max(value) AS value
  FROM (SELECT user_id, artist_id, CAST(weight AS DOUBLE) AS value FROM ms
        UNION ALL
        SELECT user_id, artist_id, CAST(value AS DOUBLE) FROM chosen WHERE value IS NOT NULL)
  GROUP BY user_id, artist_id),
cat AS (SELECT count(DISTINCT artist_id) AS n FROM r),
us AS (SELECT user_id, max(value) AS hi, min(value) AS mn, count(*) AS k FROM r GROUP BY user_id),
j AS (SELECT r.user_id, r.artist_id, r.value, us.hi,
             CASE WHEN us.k < (SELECT n FROM cat) THEN 0.0 ELSE us.mn END AS lo
      FROM r JOIN us USING (user_id))
SELECT user_id, artist_id, (value - lo) / (hi - lo) AS scaled FROM j WHERE hi <> lo
"""

ARTIST_NEIGHBORS_SQL = """
WITH v AS (SELECT DISTINCT artist_id, CAST(genre_vec AS DOUBLE[]) AS v FROM artists WHERE genre_vec IS NOT NULL),
n AS (SELECT artist_id, v, sqrt(list_dot_product(v, v)) AS nrm FROM v),
pairs AS (
  SELECT a.artist_id, b.artist_id AS neighbor_id, list_dot_product(a.v, b.v) / (a.nrm * b.nrm) AS similarity
  FROM n a JOIN n b ON a.artist_id <> b.artist_id
  WHERE a.nrm > 0 AND b.nrm > 0)
SELECT artist_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, neighbor_id) AS rank
      FROM pairs)
WHERE rank <= 5
"""
