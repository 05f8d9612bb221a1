WITH pairs AS (
    SELECT year, factor, score, value,
        rank() OVER (PARTITION BY year, factor ORDER BY score)
            + (count(*) OVER (PARTITION BY year, factor, score) - 1) / 2 AS score_rank,
        rank() OVER (PARTITION BY year, factor ORDER BY value)
            + (count(*) OVER (PARTITION BY year, factor, value) - 1) / 2 AS value_rank
    FROM @happiness.scores
    UNPIVOT (value FOR factor IN (
        gdp, social_support, healthy_life_expectancy, freedom, generosity, corruption))
), wanted AS (
    SELECT year, unnest([
        'gdp', 'social_support', 'healthy_life_expectancy', 'freedom', 'generosity', 'corruption'
    ]) AS factor
    FROM (VALUES (2019), (2020)) years (year)
)
SELECT year, factor, count(value) AS countries,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT score) > 1
        THEN corr(value, score) END AS pearson,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT score) > 1
        THEN corr(value_rank, score_rank) END AS spearman
FROM wanted
LEFT JOIN pairs USING (year, factor)
GROUP BY year, factor
