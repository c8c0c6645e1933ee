-- 90-day funnel metrics per representative name for outsourced representatives, as of 2020-08-14.
WITH base AS (
    SELECT a.app_id, l.loan_amt, r.rep_name,
           CASE WHEN a.status IN ('Sold', 'Accept', 'Offered', 'Did not sell', 'Customer Reject', 'Close Reject')
                THEN 1 ELSE 0 END AS approval_count
    FROM applications a
    JOIN representatives r ON a.rep_id = r.rep_id AND r.rep_type = 'Outsourced'
    LEFT JOIN loans l ON l.app_id = a.app_id
    WHERE CAST(a.application_date AS DATE) >= DATE '2020-08-14' - INTERVAL 90 DAY
)
SELECT rep_name, COUNT(*) AS apps, CAST(SUM(loan_amt) AS DOUBLE) / COUNT(*) AS loan_amt_per_app,
       AVG(CAST(loan_amt AS DOUBLE)) AS avg_loan_amt,
       CAST(ROUND(CAST(SUM(approval_count) AS DECIMAL(20, 0)) / CAST(COUNT(*) AS DECIMAL(20, 0)), 2) AS DECIMAL(10, 2))
           AS approval_pct
FROM base GROUP BY rep_name
