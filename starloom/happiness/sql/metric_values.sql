-- One row per year, country and known value of the score or of a factor.
SELECT year, country, metric, value
FROM @happiness.scores
UNPIVOT (value FOR metric IN (
    score, gdp, social_support, healthy_life_expectancy, freedom, generosity, corruption))
