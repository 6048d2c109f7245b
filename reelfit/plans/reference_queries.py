"""SQL statements of what the jobs compute, in portable SQL over the raw tables.

Each constant states one job's result as a single SELECT over tables named
``ratings``, ``movies``, ``rating_lines`` and ``movie_lines``, written for an
embedded SQL engine (DuckDB).  The tests run them on small tables and
compare the jobs' output with theirs.  They are specifications, read whole
by a single process, and are not how the jobs run.
"""

# Usable ratings: user, item and an on-scale rating present.
USABLE_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

# Catalogue rows with the title and genre features.
ITEM_FEATURES_SQL = """
SELECT item_id, title, genres,
       CAST(length(title) AS INTEGER) AS title_len,
       CAST(length(title) - length(replace(title, ' ', '')) AS INTEGER) AS title_spaces,
       CAST(length(genres) - length(replace(genres, '|', '')) AS INTEGER) AS genre_seps,
       CASE WHEN title IS NULL THEN NULL
            ELSE substring(title, greatest(length(title) - 4, 1),
                           greatest(length(title) - greatest(length(title) - 4, 1), 0)) END AS year,
       contains(genres, '|') AS is_multi_genre
FROM movies
"""

# The modelling table: usable ratings joined to every catalogue row of their item.
RATING_SET_CTE = f"""
WITH u AS ({USABLE_RATINGS_SQL}),
m AS ({ITEM_FEATURES_SQL}),
t AS (SELECT u.user_id, u.item_id, u.rating, u.ts, m.title, m.genres, m.title_len,
             m.title_spaces, m.genre_seps, m.year, m.is_multi_genre
      FROM u LEFT JOIN m ON u.item_id = m.item_id)
"""

BUILD_RATING_SET_SQL = RATING_SET_CTE + """
SELECT user_id, item_id, rating, ts, title, genres, title_len, title_spaces, genre_seps, year FROM t
"""

# The sequential effects, each the mean residual per key after the earlier ones.
EFFECT_CHAIN_CTE = RATING_SET_CTE + """,
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM t),
e_item AS (SELECT t.item_id, avg(t.rating - mu.mu) AS effect, count(*) AS n
           FROM t CROSS JOIN mu GROUP BY t.item_id),
r1 AS (SELECT t.*, t.rating - mu.mu - coalesce(e_item.effect, 0) AS res
       FROM t CROSS JOIN mu LEFT JOIN e_item ON t.item_id = e_item.item_id),
e_user AS (SELECT user_id, avg(res) AS effect, count(*) AS n FROM r1
           GROUP BY user_id HAVING count(*) > 3),
r2 AS (SELECT r1.* REPLACE (r1.res - coalesce(e_user.effect, 0) AS res)
       FROM r1 LEFT JOIN e_user ON r1.user_id = e_user.user_id),
e_year AS (SELECT year, avg(res) AS effect, count(*) AS n FROM r2 GROUP BY year),
r3 AS (SELECT r2.* REPLACE (r2.res - coalesce(e.effect, 0) AS res)
       FROM r2 LEFT JOIN e_year e ON r2.year IS NOT DISTINCT FROM e.year),
e_title_spaces AS (SELECT title_spaces, avg(res) AS effect, count(*) AS n FROM r3 GROUP BY title_spaces),
r4 AS (SELECT r3.* REPLACE (r3.res - coalesce(e.effect, 0) AS res)
       FROM r3 LEFT JOIN e_title_spaces e ON r3.title_spaces IS NOT DISTINCT FROM e.title_spaces),
e_genre_seps AS (SELECT genre_seps, avg(res) AS effect, count(*) AS n FROM r4 GROUP BY genre_seps),
r5 AS (SELECT r4.* REPLACE (r4.res - coalesce(e.effect, 0) AS res)
       FROM r4 LEFT JOIN e_genre_seps e ON r4.genre_seps IS NOT DISTINCT FROM e.genre_seps),
e_title_len AS (SELECT title_len, avg(res) AS effect, count(*) AS n FROM r5 GROUP BY title_len),
r6 AS (SELECT r5.* REPLACE (r5.res - coalesce(e.effect, 0) AS res)
       FROM r5 LEFT JOIN e_title_len e ON r5.title_len IS NOT DISTINCT FROM e.title_len),
e_genres AS (SELECT genres, avg(res) AS effect, count(*) AS n FROM r6 GROUP BY genres)
"""

ITEM_EFFECT_SQL = EFFECT_CHAIN_CTE + "SELECT item_id, effect, n FROM e_item"
USER_EFFECT_SQL = EFFECT_CHAIN_CTE + "SELECT user_id, effect, n FROM e_user"
YEAR_EFFECT_SQL = EFFECT_CHAIN_CTE + "SELECT year, effect, n FROM e_year"
TITLE_SPACES_EFFECT_SQL = EFFECT_CHAIN_CTE + "SELECT title_spaces, effect, n FROM e_title_spaces"
GENRE_COUNT_EFFECT_SQL = EFFECT_CHAIN_CTE + "SELECT genre_seps, effect, n FROM e_genre_seps"
TITLE_LENGTH_EFFECT_SQL = EFFECT_CHAIN_CTE + "SELECT title_len, effect, n FROM e_title_len"
GENRES_EFFECT_SQL = EFFECT_CHAIN_CTE + "SELECT genres, effect, n FROM e_genres"

FIT_EFFECTS_SQL = EFFECT_CHAIN_CTE + """
SELECT 'mu' AS effect_name, CAST(NULL AS VARCHAR) AS key, mu AS effect, n FROM mu
UNION ALL SELECT 'item', CAST(item_id AS VARCHAR), effect, n FROM e_item
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), effect, n FROM e_user
UNION ALL SELECT 'year', year, effect, n FROM e_year
UNION ALL SELECT 'title_spaces', CAST(title_spaces AS VARCHAR), effect, n FROM e_title_spaces
UNION ALL SELECT 'genre_seps', CAST(genre_seps AS VARCHAR), effect, n FROM e_genre_seps
UNION ALL SELECT 'title_len', CAST(title_len AS VARCHAR), effect, n FROM e_title_len
UNION ALL SELECT 'genres', genres, effect, n FROM e_genres
"""

EFFECT_CURVES_SQL = EFFECT_CHAIN_CTE + """
SELECT 'title_spaces' AS curve, title_spaces AS key, effect, n FROM e_title_spaces
UNION ALL SELECT 'genre_seps', genre_seps, effect, n FROM e_genre_seps
"""

# Scoring of the rows of a CTE named {rows}: prefix sums, raw and final predictions.
SCORING_TEMPLATE = """
parts AS (
  SELECT {rows}.*, mu.mu AS c0,
         coalesce(ei.effect, 0) AS c1, coalesce(eu.effect, 0) AS c2, coalesce(ey.effect, 0) AS c3,
         coalesce(es.effect, 0) AS c4, coalesce(eg.effect, 0) AS c5, coalesce(el.effect, 0) AS c6,
         CASE WHEN {rows}.is_multi_genre THEN coalesce(en.effect, 0) ELSE 0 END AS c7
  FROM {rows} CROSS JOIN mu
  LEFT JOIN e_item ei ON {rows}.item_id = ei.item_id
  LEFT JOIN e_user eu ON {rows}.user_id = eu.user_id
  LEFT JOIN e_year ey ON {rows}.year IS NOT DISTINCT FROM ey.year
  LEFT JOIN e_title_spaces es ON {rows}.title_spaces IS NOT DISTINCT FROM es.title_spaces
  LEFT JOIN e_genre_seps eg ON {rows}.genre_seps IS NOT DISTINCT FROM eg.genre_seps
  LEFT JOIN e_title_len el ON {rows}.title_len IS NOT DISTINCT FROM el.title_len
  LEFT JOIN e_genres en ON {rows}.genres IS NOT DISTINCT FROM en.genres
),
pre AS (
  SELECT *, c0 + c1 AS pred_1, c0 + c1 + c2 AS pred_2, c0 + c1 + c2 + c3 AS pred_3,
         c0 + c1 + c2 + c3 + c4 AS pred_4, c0 + c1 + c2 + c3 + c4 + c5 AS pred_5,
         c0 + c1 + c2 + c3 + c4 + c5 + c6 AS pred_6,
         c0 + c1 + c2 + c3 + c4 + c5 + c6 + c7 AS raw
  FROM parts
),
clamped AS (SELECT *, CASE WHEN raw > 5 THEN 5.0 WHEN raw < 0.5 THEN 0.5 ELSE raw END AS cl FROM pre),
scored AS (
  SELECT *, CASE WHEN cl > 4.75 AND cl < 4.95 THEN 4.75
                 WHEN cl > 0.55 AND cl < 0.75 THEN 0.75 ELSE cl END AS pred
  FROM clamped
)
"""

# Every training row with the prefix sums of the model, raw and final predictions.
SCORED_CTE = EFFECT_CHAIN_CTE + "," + SCORING_TEMPLATE.format(rows="t")

# The RMSE of the mean, the six prefixes and the final model over the scored rows.
LADDER_SELECT = """,
ms AS (
  SELECT sqrt(avg(power(rating - c0, 2))) AS m0, sqrt(avg(power(rating - pred_1, 2))) AS m1,
         sqrt(avg(power(rating - pred_2, 2))) AS m2, sqrt(avg(power(rating - pred_3, 2))) AS m3,
         sqrt(avg(power(rating - pred_4, 2))) AS m4, sqrt(avg(power(rating - pred_5, 2))) AS m5,
         sqrt(avg(power(rating - pred_6, 2))) AS m6, sqrt(avg(power(rating - pred, 2))) AS m7
  FROM scored
),
ladder AS (
  SELECT 1 AS step, 'mean' AS method, m0 AS rmse FROM ms
  UNION ALL SELECT 2, '+item', m1 FROM ms
  UNION ALL SELECT 3, '+user', m2 FROM ms
  UNION ALL SELECT 4, '+year', m3 FROM ms
  UNION ALL SELECT 5, '+title_spaces', m4 FROM ms
  UNION ALL SELECT 6, '+genre_seps', m5 FROM ms
  UNION ALL SELECT 7, '+title_len', m6 FROM ms
  UNION ALL SELECT 8, 'final', m7 FROM ms
)
"""

SCORE_FINAL_PREDICTIONS_SQL = SCORED_CTE + """
SELECT user_id, item_id, rating, ts, title, genres, raw, pred FROM scored
"""

PREDICT_ADDITIVE_SQL = SCORED_CTE + """
SELECT user_id, item_id, rating, ts, pred_1, pred_2, pred_3, pred_4, pred_5, pred_6 FROM scored
"""

IN_SAMPLE_LADDER_SQL = SCORED_CTE + LADDER_SELECT + "SELECT step, method, rmse FROM ladder"

PREDICTION_RANGE_AUDIT_SQL = SCORED_CTE + """
SELECT count(*) AS n_rows, min(raw) AS min_raw, max(raw) AS max_raw,
       count(*) FILTER (WHERE raw > 5) AS n_above,
       count(*) FILTER (WHERE raw < 0.5) AS n_below,
       count(*) FILTER (WHERE raw > 4.75 AND raw < 4.95) AS n_upper_band,
       count(*) FILTER (WHERE raw > 0.55 AND raw < 0.75) AS n_lower_band
FROM scored
"""

MAX_ABSOLUTE_ERROR_SQL = SCORED_CTE + """,
err AS (SELECT user_id, item_id, rating, ts, pred, abs(rating - pred) AS abs_error FROM scored)
SELECT * FROM err WHERE abs_error >= (SELECT max(abs_error) FROM err) - 1e-9
"""

# ------------------------------------------------------------------ profiles
PROFILE_BY_YEAR_SQL = RATING_SET_CTE + """
SELECT year, count(*) AS n, avg(rating) AS mean_rating FROM t GROUP BY year ORDER BY year NULLS LAST
"""
PROFILE_BY_TITLE_SPACES_SQL = RATING_SET_CTE + """
SELECT title_spaces, count(*) AS n, avg(rating) AS mean_rating FROM t
GROUP BY title_spaces ORDER BY title_spaces NULLS LAST
"""
PROFILE_BY_TITLE_LENGTH_SQL = RATING_SET_CTE + """
SELECT title_len, count(*) AS n, avg(rating) AS mean_rating FROM t
GROUP BY title_len ORDER BY title_len NULLS LAST
"""
PROFILE_BY_GENRE_COUNT_SQL = RATING_SET_CTE + """
SELECT CAST(genre_seps + 1 AS INTEGER) AS genre_count, count(*) AS n, avg(rating) AS mean_rating FROM t
GROUP BY genre_count ORDER BY genre_count NULLS LAST
"""
GENRE_STRING_PROFILE_SQL = RATING_SET_CTE + """
SELECT genres, count(*) AS n, avg(rating) AS mean_rating FROM t GROUP BY genres ORDER BY genres NULLS LAST
"""
DATASET_OVERVIEW_SQL = RATING_SET_CTE + """
SELECT count(*) AS n_rows, 6 AS n_columns, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_titles,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres,
       avg(rating) AS mean_rating
FROM t
"""
PREVIEW_ROWS_SQL = RATING_SET_CTE + """
SELECT user_id, item_id, rating, ts, title, genres FROM t
ORDER BY user_id NULLS LAST, ts NULLS LAST, item_id NULLS LAST, rating NULLS LAST,
         title NULLS LAST, genres NULLS LAST
LIMIT 6
"""
RATING_DISTRIBUTION_SQL = f"""
WITH u AS ({USABLE_RATINGS_SQL})
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM u) AS share FROM u GROUP BY rating ORDER BY rating
"""
ITEM_RATING_STATS_SQL = f"""
WITH u AS ({USABLE_RATINGS_SQL})
SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       item_id IN (SELECT item_id FROM movies) AS in_catalogue
FROM u GROUP BY item_id
"""
USER_ACTIVITY_STATS_SQL = f"""
WITH u AS ({USABLE_RATINGS_SQL})
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) > 3 AS has_user_effect
FROM u GROUP BY user_id
"""
ACTIVE_USER_RATINGS_SQL = f"""
WITH u AS ({USABLE_RATINGS_SQL})
SELECT * FROM u WHERE user_id IN (SELECT user_id FROM u GROUP BY user_id HAVING count(*) > 3)
"""
LATEST_RATING_PER_PAIR_SQL = f"""
WITH u AS ({USABLE_RATINGS_SQL})
SELECT user_id, item_id, arg_max(rating, ts * 100 + rating * 2) AS rating, max(ts) AS ts, count(*) AS n_rows
FROM u WHERE ts IS NOT NULL GROUP BY user_id, item_id
"""
STREAM_ITEM_RUNNING_STATS_SQL = f"""
WITH u AS ({USABLE_RATINGS_SQL})
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM u GROUP BY item_id
"""
STREAM_ITEM_EFFECT_REFRESH_SQL = f"""
WITH u AS ({USABLE_RATINGS_SQL})
SELECT item_id, avg(rating) - (SELECT avg(rating) FROM u) AS effect, count(*) AS n FROM u GROUP BY item_id
"""

# ------------------------------------------------------------------ splits
COLD_START_REPAIR_SQL = f"""
WITH u AS ({USABLE_RATINGS_SQL}),
lab AS (SELECT *, coalesce(ts >= 1230768000, false) AS late FROM u),
tu AS (SELECT DISTINCT user_id FROM lab WHERE NOT late),
ti AS (SELECT DISTINCT item_id FROM lab WHERE NOT late)
SELECT user_id, item_id, rating, ts,
       CASE WHEN late AND user_id IN (SELECT user_id FROM tu) AND item_id IN (SELECT item_id FROM ti)
            THEN 'holdout' ELSE 'train' END AS split,
       late AND NOT (user_id IN (SELECT user_id FROM tu) AND item_id IN (SELECT item_id FROM ti)) AS moved
FROM lab
"""

# ------------------------------------------------------------------ quality
RATING_QUALITY_REPORT_SQL = """
WITH r AS (SELECT * FROM ratings),
g AS (SELECT user_id, item_id, rating, ts, count(*) AS c FROM r GROUP BY ALL),
tr AS (SELECT DISTINCT user_id, item_id, ts FROM r
       WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL),
pr AS (SELECT DISTINCT user_id, item_id FROM tr)
SELECT * FROM (VALUES
  ('total', (SELECT count(*) FROM r)),
  ('null_item', (SELECT count(*) FROM r WHERE item_id IS NULL)),
  ('null_rating', (SELECT count(*) FROM r WHERE rating IS NULL)),
  ('null_ts', (SELECT count(*) FROM r WHERE ts IS NULL)),
  ('off_scale', (SELECT count(*) FROM r WHERE rating IS NOT NULL
                 AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))),
  ('bad_ts', (SELECT count(*) FROM r WHERE ts IS NOT NULL AND (ts < 788918400 OR ts > 1262303999))),
  ('exact_repeat', (SELECT coalesce(sum(c - 1), 0) FROM g)),
  ('rerate', (SELECT count(*) FROM tr) - (SELECT count(*) FROM pr)),
  ('orphan_item', (SELECT count(*) FROM r WHERE item_id IS NOT NULL
                   AND item_id NOT IN (SELECT item_id FROM movies)))
) AS v("check", "rows")
"""
CATALOGUE_KEY_CHECK_SQL = """
SELECT item_id, count(*) AS n_rows, count(DISTINCT (title, genres)) AS n_versions
FROM movies GROUP BY item_id HAVING count(*) > 1
"""
ORPHAN_RATINGS_SQL = """
SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM ratings
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
"""
YEAR_PARSE_AUDIT_SQL = f"""
SELECT item_id, title, year FROM ({ITEM_FEATURES_SQL})
WHERE year IS NULL OR NOT regexp_matches(year, '^[0-9]{{4}}$')
"""
GENRE_ORDER_VARIANTS_SQL = """
WITH s AS (SELECT genres, count(*) AS n_rows,
                  array_to_string(list_sort(list_distinct(string_split(genres, '|'))), '|') AS canonical
           FROM movies WHERE genres IS NOT NULL AND genres <> '' GROUP BY genres)
SELECT genres, canonical, n_rows FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING count(*) > 1)
"""

# ------------------------------------------------------------------ line deliveries
INGEST_RATING_LINES_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM rating_lines),
p AS (SELECT file_name, line_no, string_split(text, '::') AS f FROM l),
q AS (SELECT file_name, line_no, len(f) AS k, trim(f[1]) AS a, trim(f[2]) AS b, trim(f[3]) AS c,
             trim(f[4]) AS d FROM p)
SELECT file_name, line_no, TRY_CAST(a AS BIGINT) AS user_id, TRY_CAST(b AS BIGINT) AS item_id,
       TRY_CAST(c AS DOUBLE) AS rating, TRY_CAST(d AS BIGINT) AS ts
FROM q
WHERE k = 4 AND regexp_matches(a, '^[0-9]+$') AND regexp_matches(b, '^[0-9]+$')
  AND regexp_matches(c, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') AND regexp_matches(d, '^[0-9]+$')
  AND TRY_CAST(c AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""
INGEST_MOVIE_LINES_SQL = """
WITH l AS (SELECT file_name, line_no,
                  regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS text
           FROM movie_lines),
p AS (SELECT file_name, line_no, text, strpos(text, '::') AS i1 FROM l),
q AS (SELECT file_name, line_no,
             CASE WHEN i1 = 0 THEN text ELSE substring(text, 1, i1 - 1) END AS id,
             CASE WHEN i1 = 0 THEN '' ELSE substring(text, i1 + 2) END AS rest FROM p),
r AS (SELECT *, strpos(rest, '::') AS i2 FROM q)
SELECT file_name, line_no, CAST(id AS BIGINT) AS item_id,
       CASE WHEN i2 = 0 THEN rest ELSE substring(rest, 1, i2 - 1) END AS title,
       CASE WHEN i2 = 0 THEN '' ELSE substring(rest, i2 + 2) END AS genres
FROM r WHERE regexp_matches(id, '^[0-9]+$')
"""
CATALOGUE_FROM_LINES_LATEST_SQL = f"""
WITH t AS ({INGEST_MOVIE_LINES_SQL}),
w AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, line_no DESC) AS k FROM t)
SELECT file_name, line_no, item_id, title, genres FROM w WHERE k = 1
"""

# A model fitted on the ratings before 2009, and the ratings of 2009 after repair (hu).
TIME_HOLDOUT_CTE = (
    EFFECT_CHAIN_CTE.replace(
        f"WITH u AS ({USABLE_RATINGS_SQL})",
        f"WITH u AS (SELECT user_id, item_id, rating, ts FROM ({COLD_START_REPAIR_SQL}) WHERE split = 'train')",
    )
    + f""",
hu AS (SELECT user_id, item_id, rating, ts FROM ({COLD_START_REPAIR_SQL}) WHERE split = 'holdout'),
"""
)
# The held-out ratings scored by that model.
TIME_HOLDOUT_SCORED_CTE = (
    TIME_HOLDOUT_CTE
    + """h AS (SELECT hu.user_id, hu.item_id, hu.rating, hu.ts, m.title, m.genres, m.title_len,
             m.title_spaces, m.genre_seps, m.year, m.is_multi_genre
      FROM hu LEFT JOIN m ON hu.item_id = m.item_id),"""
    + SCORING_TEMPLATE.format(rows="h")
)
TIME_HOLDOUT_LADDER_SQL = (
    TIME_HOLDOUT_SCORED_CTE + LADDER_SELECT + "SELECT step, method, 'holdout' AS split, rmse FROM ladder"
)

# How often each rating met each predicted half star; of two equally near ones the greater.
HALF_STAR_CONFUSION_SQL = TIME_HOLDOUT_SCORED_CTE + """
SELECT rating, greatest(0.5, least(5.0, floor(2 * raw + 0.5 + 1e-9) / 2)) AS star, count(*) AS n
FROM scored GROUP BY 1, 2
"""


def _penalised(penalty: int) -> str:
    """The final error of the same model, its effects shrunk by ``penalty``."""
    ladder = TIME_HOLDOUT_LADDER_SQL
    for residual in ("res", "t.rating - mu.mu"):
        ladder = ladder.replace(f"avg({residual})", f"sum({residual}) / (count(*) + {penalty})")
    return f"SELECT {penalty} AS penalty, rmse FROM ({ladder}) WHERE step = 8"


PENALTY_SEARCH_SQL = f"""
WITH errors AS ({" UNION ALL ".join(map(_penalised, range(11)))})
SELECT penalty, rmse,
       coalesce(penalty = (SELECT min(penalty) FROM errors WHERE rmse < (SELECT min(rmse) FROM errors) + 1e-9), false)
         AS best
FROM errors
"""

# Delivered ratings scored by the model of the ratings before; their films may be new.
SCORED_DELIVERY_CTE = EFFECT_CHAIN_CTE + f""",
d AS ({INGEST_RATING_LINES_SQL}),
c AS (SELECT item_id, title, genres FROM ({CATALOGUE_FROM_LINES_LATEST_SQL})),
films AS (SELECT * FROM c
          UNION ALL SELECT item_id, title, genres FROM movies WHERE item_id NOT IN (SELECT item_id FROM c)),
dt AS (SELECT d.*, f.* EXCLUDE (item_id)
       FROM d LEFT JOIN ({ITEM_FEATURES_SQL.replace("FROM movies", "FROM films")}) f ON d.item_id = f.item_id),
""" + SCORING_TEMPLATE.format(rows="dt")
SCORE_DELIVERY_SQL = SCORED_DELIVERY_CTE + """
SELECT file_name, line_no, user_id, item_id, rating, ts, title, genres, raw, pred FROM scored
"""

# How far these predictions are off each month.
WATCH_STORED_MODEL_SQL = SCORED_DELIVERY_CTE + """
SELECT CASE WHEN ts BETWEEN 788918400 AND 1262303999
            THEN CAST(date_trunc('month', DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER)) AS DATE) END AS month,
       count(*) AS n,
       count(CASE WHEN user_id NOT IN (SELECT user_id FROM e_user)
                    OR item_id NOT IN (SELECT item_id FROM e_item) THEN 1 END) AS n_unknown,
       sqrt(avg((rating - pred) * (rating - pred))) AS rmse, avg(rating - pred) AS mean_error
FROM scored GROUP BY 1
"""

# The ten films that each user has not rated and the model predicts the most stars for.
RECOMMEND_UNSEEN_ITEMS_SQL = EFFECT_CHAIN_CTE + """,
open_films AS (
  SELECT users.user_id, m.* FROM (SELECT DISTINCT user_id FROM u) users CROSS JOIN m
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = users.user_id AND r.item_id = m.item_id)
),
""" + SCORING_TEMPLATE.format(rows="open_films") + """,
best AS (SELECT user_id, item_id, max(raw) AS raw, max(pred) AS pred FROM scored GROUP BY user_id, item_id),
placed AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(raw, 9) DESC, item_id) AS INTEGER) AS rank,
                  item_id, raw, pred FROM best)
SELECT * FROM placed WHERE rank <= 10
"""

# What users rated in 2009 of the ten best predicted and the ten most rated films they had not rated before.
RECOMMENDATION_BACKTEST_SQL = TIME_HOLDOUT_CTE + """
open_films AS (
  SELECT users.user_id, m.* FROM (SELECT DISTINCT user_id FROM hu) users CROSS JOIN m
  WHERE NOT EXISTS (SELECT 1 FROM u r WHERE r.user_id = users.user_id AND r.item_id = m.item_id)
),
""" + SCORING_TEMPLATE.format(rows="open_films") + """,
best AS (SELECT user_id, item_id, max(raw) AS raw FROM scored GROUP BY user_id, item_id),
counts AS (SELECT item_id, count(*) AS n FROM u GROUP BY item_id),
placed AS (
  SELECT 'model' AS list, user_id, item_id,
         row_number() OVER (PARTITION BY user_id ORDER BY round(raw, 9) DESC, item_id) AS rank FROM best
  UNION ALL
  SELECT 'popular', user_id, item_id,
         row_number() OVER (PARTITION BY user_id ORDER BY coalesce(n, 0) DESC, item_id)
  FROM best LEFT JOIN counts USING (item_id)
),
met AS (
  SELECT list, p.user_id, p.item_id, count(hu.rating) AS n, sum(hu.rating) AS s
  FROM placed p LEFT JOIN hu ON hu.user_id = p.user_id AND hu.item_id = p.item_id
  WHERE rank <= 10 GROUP BY ALL
)
SELECT list, (SELECT count(DISTINCT user_id) FROM hu) AS n_users, count(user_id) AS n_listed,
       count(CASE WHEN n > 0 THEN 1 END) AS n_hits, count(DISTINCT CASE WHEN n > 0 THEN user_id END) AS hit_users,
       sum(s) / sum(n) AS mean_rating
FROM (VALUES ('model'), ('popular')) lists(list) LEFT JOIN met USING (list) GROUP BY list
"""

# All ratings with the smallest id of their film; ids that share a title with its year are one film.
UNIFY_DUPLICATE_FILMS_SQL = r"""
WITH RECURSIVE titles AS (
  SELECT DISTINCT item_id, key
  FROM (SELECT item_id, trim(regexp_replace(lower(title), '[\t-\r ]+', ' ', 'g')) AS key FROM movies)
  WHERE regexp_matches(key, '\([0-9]{4}\)$')
),
links AS (SELECT DISTINCT a.item_id, b.item_id AS other FROM titles a JOIN titles b USING (key)),
reach AS (
  SELECT item_id, other FROM links
  UNION
  SELECT r.item_id, l.other FROM reach r JOIN links l ON r.other = l.item_id
),
films AS (SELECT item_id, min(other) AS film_id FROM reach GROUP BY item_id)
SELECT user_id, r.item_id, rating, ts, coalesce(film_id, r.item_id) AS film_id
FROM ratings r LEFT JOIN films f ON r.item_id = f.item_id
"""

# Rating lines that do not parse, with the first reason that applies.
RATING_LINES_QUARANTINE_SQL = """
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM rating_lines),
p AS (SELECT *, string_split(text, '::') AS f FROM l),
q AS (SELECT file_name, line_no, line, text, len(f) AS k, trim(f[1]) AS a, trim(f[2]) AS b,
             trim(f[3]) AS c, trim(f[4]) AS d FROM p),
r AS (
  SELECT *, CASE
    WHEN text = '' THEN 'empty'
    WHEN k <> 4 THEN 'field_count'
    WHEN NOT regexp_matches(a, '^[0-9]+$') OR TRY_CAST(a AS BIGINT) IS NULL THEN 'bad_user'
    WHEN NOT regexp_matches(b, '^[0-9]+$') OR TRY_CAST(b AS BIGINT) IS NULL THEN 'bad_item'
    WHEN NOT regexp_matches(c, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN 'bad_rating'
    WHEN TRY_CAST(c AS DOUBLE) NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'off_scale'
    WHEN NOT regexp_matches(d, '^[0-9]+$') OR TRY_CAST(d AS BIGINT) IS NULL THEN 'bad_ts'
  END AS reason
  FROM q
)
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

# ------------------------------------------------------- propagated missing effects
# The effect chain when a missing effect propagates: a group's effect is missing
# as soon as one of its rows lacks an earlier effect.
EFFECT_CHAIN_PROPAGATE_CTE = RATING_SET_CTE + """,
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM t),
e_item AS (SELECT t.item_id, avg(t.rating - mu.mu) AS effect, count(*) AS n
           FROM t CROSS JOIN mu GROUP BY t.item_id),
r1 AS (SELECT t.*, t.rating - mu.mu - e_item.effect AS res
       FROM t CROSS JOIN mu LEFT JOIN e_item ON t.item_id = e_item.item_id),
e_user AS (SELECT user_id, CASE WHEN count(res) = count(*) THEN avg(res) END AS effect, count(*) AS n
           FROM r1 GROUP BY user_id HAVING count(*) > 3),
r2 AS (SELECT r1.* REPLACE (r1.res - e_user.effect AS res)
       FROM r1 LEFT JOIN e_user ON r1.user_id = e_user.user_id),
e_year AS (SELECT year, CASE WHEN count(res) = count(*) THEN avg(res) END AS effect, count(*) AS n
           FROM r2 GROUP BY year),
r3 AS (SELECT r2.* REPLACE (r2.res - e.effect AS res)
       FROM r2 LEFT JOIN e_year e ON r2.year IS NOT DISTINCT FROM e.year),
e_title_spaces AS (SELECT title_spaces, CASE WHEN count(res) = count(*) THEN avg(res) END AS effect,
                          count(*) AS n
                   FROM r3 GROUP BY title_spaces),
r4 AS (SELECT r3.* REPLACE (r3.res - e.effect AS res)
       FROM r3 LEFT JOIN e_title_spaces e ON r3.title_spaces IS NOT DISTINCT FROM e.title_spaces),
e_genre_seps AS (SELECT genre_seps, CASE WHEN count(res) = count(*) THEN avg(res) END AS effect,
                        count(*) AS n
                 FROM r4 GROUP BY genre_seps),
r5 AS (SELECT r4.* REPLACE (r4.res - e.effect AS res)
       FROM r4 LEFT JOIN e_genre_seps e ON r4.genre_seps IS NOT DISTINCT FROM e.genre_seps),
e_title_len AS (SELECT title_len, CASE WHEN count(res) = count(*) THEN avg(res) END AS effect,
                       count(*) AS n
                FROM r5 GROUP BY title_len),
r6 AS (SELECT r5.* REPLACE (r5.res - e.effect AS res)
       FROM r5 LEFT JOIN e_title_len e ON r5.title_len IS NOT DISTINCT FROM e.title_len),
e_genres AS (SELECT genres, CASE WHEN count(res) = count(*) THEN avg(res) END AS effect, count(*) AS n
             FROM r6 GROUP BY genres)
"""

# Scoring as the original analysis writes it: the two-effect and the final
# predictions count a missing effect 0, the others do not; a missing gate
# makes the final prediction missing.
SCORING_PROPAGATE_TEMPLATE = """
parts AS (
  SELECT {rows}.*, mu.mu AS c0, ei.effect AS v1, eu.effect AS v2, ey.effect AS v3,
         es.effect AS v4, eg.effect AS v5, el.effect AS v6, en.effect AS v7
  FROM {rows} CROSS JOIN mu
  LEFT JOIN e_item ei ON {rows}.item_id = ei.item_id
  LEFT JOIN e_user eu ON {rows}.user_id = eu.user_id
  LEFT JOIN e_year ey ON {rows}.year IS NOT DISTINCT FROM ey.year
  LEFT JOIN e_title_spaces es ON {rows}.title_spaces IS NOT DISTINCT FROM es.title_spaces
  LEFT JOIN e_genre_seps eg ON {rows}.genre_seps IS NOT DISTINCT FROM eg.genre_seps
  LEFT JOIN e_title_len el ON {rows}.title_len IS NOT DISTINCT FROM el.title_len
  LEFT JOIN e_genres en ON {rows}.genres IS NOT DISTINCT FROM en.genres
),
pre AS (
  SELECT *, c0 + v1 AS pred_1, c0 + coalesce(v1, 0) + coalesce(v2, 0) AS pred_2,
         c0 + v1 + v2 + v3 AS pred_3, c0 + v1 + v2 + v3 + v4 AS pred_4,
         c0 + v1 + v2 + v3 + v4 + v5 AS pred_5, c0 + v1 + v2 + v3 + v4 + v5 + v6 AS pred_6,
         c0 + coalesce(v1, 0) + coalesce(v2, 0) + coalesce(v3, 0) + coalesce(v4, 0)
            + coalesce(v5, 0) + coalesce(v6, 0)
            + CASE WHEN is_multi_genre IS NULL THEN NULL
                   WHEN is_multi_genre THEN coalesce(v7, 0) ELSE 0 END AS raw
  FROM parts
),
clamped AS (SELECT *, CASE WHEN raw > 5 THEN 5.0 WHEN raw < 0.5 THEN 0.5 ELSE raw END AS cl FROM pre),
scored AS (
  SELECT *, CASE WHEN cl > 4.75 AND cl < 4.95 THEN 4.75
                 WHEN cl > 0.55 AND cl < 0.75 THEN 0.75 ELSE cl END AS pred
  FROM clamped
)
"""

# The RMSE ladder when a step with any missing prediction has no RMSE.
def _rmse_or_null(pred: str) -> str:
    return f"CASE WHEN count({pred}) = count(*) THEN sqrt(avg(power(rating - {pred}, 2))) END"


LADDER_NULL_AWARE_SELECT = f""",
ms AS (
  SELECT {_rmse_or_null("c0")} AS m0, {_rmse_or_null("pred_1")} AS m1, {_rmse_or_null("pred_2")} AS m2,
         {_rmse_or_null("pred_3")} AS m3, {_rmse_or_null("pred_4")} AS m4, {_rmse_or_null("pred_5")} AS m5,
         {_rmse_or_null("pred_6")} AS m6, {_rmse_or_null("pred")} AS m7
  FROM scored
),
""" + LADDER_SELECT[LADDER_SELECT.index("ladder AS ("):]

IN_SAMPLE_PROPAGATE_LADDER_SQL = (
    EFFECT_CHAIN_PROPAGATE_CTE
    + ","
    + SCORING_PROPAGATE_TEMPLATE.format(rows="t")
    + LADDER_NULL_AWARE_SELECT
    + "SELECT step, method, rmse FROM ladder"
)
