WITH totals AS (
    SELECT company, count(*) AS n_adverts, sum(num_vacancies)::BIGINT AS vacancies,
           sum(num_applicants)::BIGINT AS applicants, sum(num_seen)::BIGINT AS seen,
           sum(num_shortlisted)::BIGINT AS shortlisted, sum(num_rejected)::BIGINT AS rejected
    FROM {{latest_board_adverts}}
    WHERE company IS NOT NULL AND COLUMNS('^num_.*') IS NOT NULL
    GROUP BY company
)
SELECT *, applicants / nullif(vacancies, 0) AS applicants_per_vacancy, seen / nullif(applicants, 0) AS seen_rate,
       shortlisted / nullif(seen, 0) AS shortlist_rate
FROM totals
