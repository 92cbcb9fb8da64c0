WITH adverts AS (
    SELECT jobrole0 AS role, date_trunc('week', postdate)::DATE AS week_start, num_vacancies
    FROM {{advert_features}} SEMI JOIN {{latest_board_adverts}} USING (source, uniqueid, postdate, downloaddate)
    WHERE jobrole0 IS NOT NULL
), weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE AS week_start FROM adverts
), weekly AS (
    SELECT role, week_start, count(adverts.role) AS n_adverts, coalesce(sum(num_vacancies), 0)::BIGINT AS vacancies
    FROM (SELECT * FROM (SELECT DISTINCT role FROM adverts), weeks) LEFT JOIN adverts USING (role, week_start)
    GROUP BY role, week_start
)
SELECT *, n_adverts / nullif(sum(n_adverts) OVER (PARTITION BY week_start), 0) AS share,
       n_adverts - lag(n_adverts) OVER (PARTITION BY role ORDER BY week_start) AS change
FROM weekly
