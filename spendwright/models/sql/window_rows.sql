-- needs: staged
-- Each staged row under every report month whose twelve months hold it.
SELECT months.month_start, s.* EXCLUDE (source)
FROM (SELECT DISTINCT action_month AS month_start FROM staged) months
JOIN staged s ON date_diff('month', s.action_month, months.month_start) BETWEEN 0 AND 11
