-- needs: indicator_ranks
WITH scenarios AS (
    SELECT *, concentration + competition + modifications + extensions + price AS below,
        unnest(['equal', 'concentration', 'competition', 'modifications', 'extensions', 'price'])
            AS scenario,
        unnest([0, concentration, competition, modifications, extensions, price]) AS once_more
    FROM indicator_ranks
), tiers AS (
    SELECT category_level, category_code, month_start, scenario,
        100 * (below + once_more) / (if(scenario = 'equal', 5, 6) * others) AS raw_score,
        if(is_large, 1, 3) + if(raw_score >= 50, 0, 1) AS priority_rank
    FROM scenarios
)
SELECT *, priority_rank != max(priority_rank) FILTER (scenario = 'equal') OVER (
    PARTITION BY category_level, category_code, month_start) AS tier_changed
FROM tiers
