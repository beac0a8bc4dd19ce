-- Acting users whose latest login contains 'mor' (ignoring case), scored by occurrences.
WITH u AS (
  SELECT actor_id AS user_id,
         arg_max(actor_login, (CASE WHEN created_at IS NULL THEN 0 ELSE 1 END, created_at, event_id)) AS login,
         count(*) AS events
  FROM stored_events WHERE actor_id IS NOT NULL GROUP BY actor_id),
s AS (SELECT *, CAST((length(lower(login)) - length(replace(lower(login), 'mor', ''))) / 3 AS BIGINT) AS score
      FROM u WHERE login IS NOT NULL)
SELECT user_id, login, events, score, count(*) OVER () AS total_count,
       row_number() OVER (ORDER BY score DESC, events DESC, user_id) AS position
FROM s WHERE score > 0
