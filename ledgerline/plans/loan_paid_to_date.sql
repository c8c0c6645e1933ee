-- Amount paid to date per loan as of 2020-08-14 from both ledgers, each row id once.
WITH b AS (
    SELECT loan_id, SUM(COALESCE(amt_paid, 0)) - SUM(COALESCE(amt_charged, 0)) AS bank_net
    FROM (SELECT DISTINCT txn_id, loan_id, amt_paid, amt_charged FROM bank_transactions
          WHERE loan_id IS NOT NULL AND trans_date <= DATE '2020-08-14')
    GROUP BY loan_id
),
a AS (
    SELECT loan_id, SUM(COALESCE(amt_paid, 0)) - SUM(COALESCE(amt_charged, 0)) AS adj_net
    FROM (SELECT DISTINCT adj_id, loan_id, amt_paid, amt_charged FROM adjustments
          WHERE loan_id IS NOT NULL AND trans_date <= DATE '2020-08-14'
            AND trans_type IS NOT NULL AND trans_type NOT IN (4, 15))
    GROUP BY loan_id
)
SELECT COALESCE(b.loan_id, a.loan_id) AS loan_id, COALESCE(bank_net, 0) AS bank_net, COALESCE(adj_net, 0) AS adj_net,
       COALESCE(bank_net, 0) + COALESCE(adj_net, 0) AS paid_amt_to_date
FROM b FULL JOIN a ON b.loan_id = a.loan_id
