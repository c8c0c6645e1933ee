-- Bank collections per calendar month up to 2020-08-14, each txn_id once.
SELECT CAST(date_trunc('month', trans_date) AS DATE) AS month, COUNT(*) AS txns, COUNT(DISTINCT loan_id) AS loans,
       SUM(COALESCE(amt_paid, 0)) AS paid, SUM(COALESCE(amt_charged, 0)) AS charged,
       SUM(COALESCE(amt_paid, 0)) - SUM(COALESCE(amt_charged, 0)) AS net
FROM (SELECT DISTINCT txn_id, loan_id, trans_date, amt_paid, amt_charged FROM bank_transactions
      WHERE loan_id IS NOT NULL AND trans_date <= DATE '2020-08-14')
GROUP BY 1
