-- Written-off totals (type 81, rounded to cents first) of contracted businesses on their latest loans.
WITH t AS (
    SELECT business_id, SUM(ROUND(amt_paid, 2)) AS write_off_amt
    FROM (SELECT DISTINCT adj_id, business_id, amt_paid FROM adjustments WHERE trans_type = 81)
    WHERE business_id IN (SELECT business_id FROM contracts)
    GROUP BY business_id
    HAVING SUM(ROUND(amt_paid, 2)) IS NOT NULL AND SUM(ROUND(amt_paid, 2)) <> 0
),
m AS (SELECT business_id, MAX(loan_date) AS d FROM loans GROUP BY business_id)
SELECT t.business_id, l.loan_id, t.write_off_amt, 1 AS write_off
FROM t JOIN m ON t.business_id = m.business_id
JOIN loans l ON l.business_id = m.business_id AND l.loan_date = m.d
