-- The sums of products of the four terms and log pay, all measured from their market's means, are a 5 by 5 matrix.
-- Sweeping it on each independent term leaves the coefficients in its last column, and the residual in its corner.
WITH RECURSIVE adverts AS MATERIALIZED (
    SELECT uniqueadid, region, jobsector, [bachelor_degree, exp_management, exp_entrylevel, fulltime, ln(comp)] AS xs
    FROM {{classified_vacancies}}
    WHERE comp > 0 AND region IS NOT NULL AND jobsector IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uniqueadid ORDER BY downloaddate DESC, postdate DESC) = 1
), centred AS MATERIALIZED (
    SELECT uniqueadid, i, xs[i + 1] AS x, xs[5] AS log_pay, x - avg(x) OVER (PARTITION BY region, jobsector, i) AS d
    FROM adverts, range(5) AS places(i)
), products AS MATERIALIZED (
    SELECT list(total ORDER BY i, j) AS m
    FROM (SELECT a.i, b.i AS j, sum(a.d * b.d) AS total FROM centred a JOIN centred b USING (uniqueadid) GROUP BY ALL)
), swept(k, kept, m) AS (
    SELECT 0, []::INT[], m FROM products
    UNION ALL
    SELECT k + 1, if(is_new, list_append(kept, k), kept),
           if(is_new, [CASE WHEN cell = 6 * k THEN -1 / own
                            WHEN k IN (cell // 5, cell % 5) THEN m[cell + 1] / own
                            ELSE m[cell + 1] - m[cell // 5 * 5 + k + 1] * m[5 * k + cell % 5 + 1] / own
                       END FOR cell IN range(25)], m)
    FROM (
        SELECT swept.*, swept.m[6 * k + 1] AS own, own > 1e-9 * products.m[6 * k + 1] AS is_new
        FROM swept, products WHERE k < 4
    )
), sizes AS (
    SELECT count(*) AS n_adverts, count(DISTINCT (region, jobsector)) AS n_markets FROM adverts
), gaps AS (
    SELECT i, avg(log_pay) FILTER (x = 1) - avg(log_pay) FILTER (x = 0) AS raw_gap FROM centred GROUP BY i
)
SELECT ['bachelor_degree', 'exp_management', 'exp_entrylevel', 'fulltime'][i + 1] AS term,
       m[5 * i + 5] AS coefficient,
       CASE WHEN m[25] > 1e-9 THEN sqrt(-m[6 * i + 1] * m[25] / (n_adverts - n_markets - len(kept))) END AS std_error,
       exp(coefficient) - 1 AS premium, raw_gap, n_adverts, n_markets
FROM swept, sizes, gaps
WHERE k = 4 AND list_contains(kept, i)
