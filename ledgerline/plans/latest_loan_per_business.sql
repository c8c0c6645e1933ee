-- Each contracted business's loans on its latest loan date.
WITH m AS (SELECT business_id, MAX(loan_date) AS max_loan_date FROM loans GROUP BY business_id)
SELECT l.business_id, l.loan_id, m.max_loan_date
FROM loans l JOIN m ON l.business_id = m.business_id AND l.loan_date = m.max_loan_date
WHERE l.business_id IN (SELECT business_id FROM contracts)
