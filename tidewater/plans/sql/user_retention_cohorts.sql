-- Users by the day they first appear, and how many of them are active on each later day.
WITH a AS (
    SELECT DISTINCT user_id, make_timestamp(ts * 1000000)::DATE AS day FROM shop_actions WHERE ts >= 1709337600 AND ts < 1710028800
), c AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM a
), s AS (
    SELECT cohort_day, count(DISTINCT user_id) AS cohort_users FROM c GROUP BY cohort_day
)
SELECT cohort_day, day - cohort_day AS day_no, any_value(cohort_users) AS cohort_users, count(*) AS active_users,
       count(*)::DOUBLE / any_value(cohort_users) AS retention
FROM c JOIN s USING (cohort_day) GROUP BY cohort_day, day
