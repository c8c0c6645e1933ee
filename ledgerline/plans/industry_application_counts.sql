-- Applications since 2018-01-01 per industry major group of the account's industry.
SELECT i.industry2, COUNT(*) AS applications
FROM applications a JOIN accounts c ON a.acct_id = c.acct_id JOIN industries i ON c.industry_id = i.industry4
WHERE a.application_date >= TIMESTAMP '2018-01-01 00:00:00'
GROUP BY i.industry2
