-- The ten industry major groups with most applications since 2018, ties to the smaller code.
SELECT industry2, applications, CAST(ROW_NUMBER() OVER (ORDER BY applications DESC, industry2) AS INTEGER) AS place
FROM (SELECT i.industry2, COUNT(*) AS applications
      FROM applications a JOIN accounts c ON a.acct_id = c.acct_id JOIN industries i ON c.industry_id = i.industry4
      WHERE a.application_date >= TIMESTAMP '2018-01-01 00:00:00'
      GROUP BY i.industry2)
QUALIFY place <= 10
