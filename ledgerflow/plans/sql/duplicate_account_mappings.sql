-- Account numbers mapped more than once.
SELECT account_num, count(*)::BIGINT AS map_rows, count(DISTINCT user_id)::BIGINT AS users,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_users
FROM account_map GROUP BY account_num HAVING count(*) > 1
