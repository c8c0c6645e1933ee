-- Application feed as of 2020-08-14: applications since 2018 of non-test accounts with flags.
WITH counts AS (
    SELECT i.industry2, COUNT(*) AS n
    FROM applications a JOIN accounts c ON a.acct_id = c.acct_id JOIN industries i ON c.industry_id = i.industry4
    WHERE a.application_date >= TIMESTAMP '2018-01-01 00:00:00'
    GROUP BY i.industry2
),
overall AS (SELECT industry2 FROM counts ORDER BY n DESC, industry2 LIMIT 10),
yday AS (
    SELECT industry2 FROM (
        SELECT i.industry2, COUNT(*) AS n
        FROM applications a JOIN accounts c ON a.acct_id = c.acct_id JOIN industries i ON c.industry_id = i.industry4
        WHERE CAST(a.application_date AS DATE) = DATE '2020-08-13'
        GROUP BY i.industry2)
    ORDER BY n DESC, industry2 LIMIT 10
),
latest AS (SELECT MAX(CAST(application_date AS DATE)) AS d FROM applications)
SELECT COALESCE(CAST(i.industry2 AS VARCHAR), '') || ' - ' || COALESCE(i.industry2_major_group, '') AS industry2,
       CASE WHEN i.industry2 IN (SELECT industry2 FROM overall) THEN 1 ELSE 0 END AS top10_industry_overall,
       CASE WHEN i.industry2 IN (SELECT industry2 FROM yday) THEN 1 ELSE 0 END AS top10_industry_last_day,
       0 AS top5_industry, a.app_id,
       CASE WHEN a.years_in_business > 400 THEN NULL ELSE a.years_in_business END AS years_in_business,
       a.annual_revenue,
       CASE WHEN upper(rtrim(a.app_type)) IN ('NEW', 'RESUBMITTED') THEN 'New' ELSE 'Subsequent' END AS app_type,
       CASE WHEN upper(rtrim(r.last_name)) = 'OUTSIDE' THEN 'Outside' ELSE 'InHouse' END AS rep_type,
       COALESCE((cr.credit_score_1 + cr.credit_score_2) / 2.0, CAST(cr.credit_score_1 AS DOUBLE),
                CAST(cr.credit_score_2 AS DOUBLE)) AS avg_credit_score,
       CASE WHEN a.app_status IN (5, 8, 11, 24) THEN 1 ELSE 0 END AS aprv_count,
       l.loan_id, l.loan_amt, a.application_date,
       CASE WHEN CAST(a.application_date AS DATE) = (SELECT d FROM latest) THEN 1 ELSE 0 END AS is_today,
       CASE WHEN a.bankrupt = 1 THEN 1 ELSE 0 END AS bankrupt, a.process_id
FROM applications a
JOIN accounts c ON a.acct_id = c.acct_id AND upper(rtrim(c.business_name)) <> 'TEST'
LEFT JOIN industries i ON c.prospective_id IS NOT NULL AND i.industry4 = c.prospect_industry_id
LEFT JOIN representatives r ON r.rep_id = c.rep_id
LEFT JOIN credit_reports cr ON cr.acct_id = a.acct_id
LEFT JOIN loans l ON l.loan_id = a.loan_id
WHERE a.application_date >= TIMESTAMP '2018-01-01 00:00:00'
