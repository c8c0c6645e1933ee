-- First bank transaction date per loan up to 2020-08-14.
SELECT loan_id, MIN(trans_date) AS first_bank_date
FROM bank_transactions
WHERE loan_id IS NOT NULL AND trans_date <= DATE '2020-08-14'
GROUP BY loan_id
