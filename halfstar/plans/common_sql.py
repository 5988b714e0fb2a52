"""SQL fragments shared by the reference statements of the jobs.

The statements are written for DuckDB over views named after the source
tables (``ratings``, ``films``, ``rating_lines``, ``film_lines``) and state
each result directly, without the rewrites the Spark jobs use, so that the
tests compare two independent formulations.
"""

# The ten valid half-star scores, as a SQL list.
SCALE_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

# Valid ratings: on-scale rows, the latest ts (NULL oldest) then the larger score per pair.
VALID_CTE = f"""valid AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
    FROM ratings WHERE rating IN {SCALE_SQL}) t
  WHERE rn = 1)"""

# Accepted lines of the raw rating export.
NEW_ROWS_CTE = f"""parts AS (
  SELECT string_split(trim(regexp_replace(line, '\\r$', ''), ' '), '::') AS f FROM rating_lines),
new_rows AS (
  SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
         CAST(f[3] AS DOUBLE) AS rating, CAST(f[4] AS BIGINT) AS ts
  FROM parts
  WHERE len(f) = 4
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[0-9]+([.][0-9]+)?') AND TRY_CAST(f[3] AS DOUBLE) IN {SCALE_SQL}
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS HUGEINT) <= 9999999999)"""

# Effects over valid ratings: raw (lam 0) and shrunken (lam 2, then 5 for users).
EFFECTS_CTE = """mu AS (SELECT avg(rating) AS mu FROM valid),
bi0 AS (SELECT item_id, avg(rating - mu) AS b_i, count(*) AS n FROM valid, mu GROUP BY item_id),
bu0 AS (SELECT v.user_id, avg(v.rating - mu - b.b_i) AS b_u, count(*) AS n
        FROM valid v JOIN bi0 b USING (item_id), mu GROUP BY v.user_id),
bi2 AS (SELECT item_id, sum(rating - mu) / (count(*) + 2.0) AS b_i, count(*) AS n
        FROM valid, mu GROUP BY item_id),
bu5 AS (SELECT v.user_id, sum(v.rating - mu - b.b_i) / (count(*) + 5.0) AS b_u, count(*) AS n
        FROM valid v JOIN bi2 b USING (item_id), mu GROUP BY v.user_id)"""

# Regularized predictions of the newly received rows.
PREDICTIONS_CTE = """pred AS (
  SELECT r.user_id, r.item_id, r.rating, mu + bi2.b_i + bu5.b_u AS pred
  FROM new_rows r CROSS JOIN mu
  LEFT JOIN bi2 ON r.item_id = bi2.item_id
  LEFT JOIN bu5 ON r.user_id = bu5.user_id)"""

# Valid ratings after the newly received ones were merged in.
MERGED_CTE = f"""merged AS (
  SELECT user_id, item_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
    FROM (SELECT user_id, item_id, rating, ts FROM ratings UNION ALL SELECT * FROM new_rows) a
    WHERE rating IN {SCALE_SQL}) t
  WHERE rn = 1)"""
