-- Box statistics of the raw cell numbers per population.
WITH q AS (
  SELECT population, COUNT(count) AS n, quantile_cont(count, 0.25)::DOUBLE AS q1, quantile_cont(count, 0.5)::DOUBLE AS median,
         quantile_cont(count, 0.75)::DOUBLE AS q3
  FROM cell_counts GROUP BY population)
SELECT population, ANY_VALUE(n) AS n, ANY_VALUE(q1) AS q1, ANY_VALUE(median) AS median, ANY_VALUE(q3) AS q3,
       LEAST(ANY_VALUE(q1), MIN(count) FILTER (count >= q1 - 1.5 * (q3 - q1)))::DOUBLE AS whisker_low,
       GREATEST(ANY_VALUE(q3), MAX(count) FILTER (count <= q3 + 1.5 * (q3 - q1)))::DOUBLE AS whisker_high
FROM cell_counts JOIN q USING (population) GROUP BY population
