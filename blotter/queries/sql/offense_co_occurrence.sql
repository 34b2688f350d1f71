WITH filed AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n
    FROM (SELECT DISTINCT report_number, nibrs_offense_code AS code FROM feed_records)
    WHERE report_number <> '0000-000000000' AND code IS NOT NULL
)
SELECT
    a.code AS code_a,
    b.code AS code_b,
    count(*) AS n_both,
    a.n AS n_a,
    b.n AS n_b,
    count(*) * (SELECT count(DISTINCT report_number) FROM filed) / (a.n * b.n) AS lift
FROM filed AS a JOIN filed AS b ON a.report_number = b.report_number AND a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
