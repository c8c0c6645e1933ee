-- Rank of each kept loan within its business as of 2020-08-14 and its adjusted amount owed.
WITH r AS (
    SELECT *, CASE WHEN loan_date <= DATE '2020-08-14' THEN ROW_NUMBER() OVER (
                  PARTITION BY business_id ORDER BY (loan_date <= DATE '2020-08-14') DESC, loan_date DESC, loan_id DESC)
              END AS rnkactive
    FROM loans WHERE loan_id NOT IN (1, 34, 57, 312)
)
SELECT loan_id, business_id, CAST(rnkactive AS INTEGER) AS rnkactive,
       CASE WHEN rnkactive = 1 THEN 0 ELSE amt_owed_fwded END AS forwarded_amt,
       amt_owed + refinancing_fee + carried_over_bal + refinanced_interest
           - CASE WHEN rnkactive = 1 THEN 0 ELSE amt_owed_fwded END AS owed_adj
FROM r
