WITH ranked AS (
    SELECT year, country, score, rank() OVER (PARTITION BY year ORDER BY score DESC) AS place
    FROM @happiness.scores
)
SELECT country,
    CASE WHEN earlier.year IS NULL THEN 'entered' WHEN later.year IS NULL THEN 'left'
        ELSE 'both' END AS status,
    earlier.score AS score_2019, later.score AS score_2020,
    earlier.place AS rank_2019, later.place AS rank_2020,
    later.score - earlier.score AS score_change, earlier.place - later.place AS places_gained
FROM (SELECT * FROM ranked WHERE year = 2019) earlier
FULL JOIN (SELECT * FROM ranked WHERE year = 2020) later USING (country)
