WITH ${flat_creatures},
labelled AS (SELECT *, coalesce(primary_type, '(none)') AS one, coalesce(secondary_type, '(none)') AS two FROM flat)
SELECT ['pair', 'primary', 'total'][grouping(one) + grouping(two) + 1] AS level,
       coalesce(one, '(all)') AS primary_type, coalesce(two, '(all)') AS secondary_type, count(*) AS creature_count,
       avg(base_experience) AS avg_experience, avg(weight / 10) AS avg_weight, avg(height / 10) AS avg_height,
       avg(exact_bmi) AS avg_bmi
FROM labelled
GROUP BY ROLLUP (one, two)
