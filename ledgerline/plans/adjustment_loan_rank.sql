-- Dense rank of each kept adjustment's loan id (newest first, null last) within its business.
SELECT adj_id, business_id, loan_id,
       CAST(DENSE_RANK() OVER (PARTITION BY business_id ORDER BY loan_id DESC NULLS LAST) AS INTEGER) AS rnk
FROM (SELECT DISTINCT adj_id, business_id, loan_id FROM adjustments
      WHERE trans_date <= DATE '2020-08-14' AND trans_type IS NOT NULL AND trans_type NOT IN (4, 15))
