-- Daily delinquency snapshot of every active loan as of 2020-08-14, stated
-- directly from the servicing rules in DuckDB SQL over the raw tables.
WITH params AS (SELECT DATE '2020-08-14' AS as_of),
bank AS (
    SELECT DISTINCT txn_id, loan_id, trans_date, amt_paid, amt_charged
    FROM bank_transactions, params
    WHERE loan_id IS NOT NULL AND trans_date <= as_of
),
adj AS (
    SELECT DISTINCT adj_id, loan_id, trans_type, amt_paid, amt_charged
    FROM adjustments, params
    WHERE loan_id IS NOT NULL AND trans_date <= as_of
),
bank_tot AS (
    SELECT loan_id, SUM(COALESCE(amt_paid, 0)) - SUM(COALESCE(amt_charged, 0)) AS bank_net,
           MIN(trans_date) AS first_bank_date
    FROM bank GROUP BY loan_id
),
adj_std AS (
    SELECT loan_id, SUM(COALESCE(amt_paid, 0)) - SUM(COALESCE(amt_charged, 0)) AS adj_net
    FROM adj WHERE trans_type IS NOT NULL AND trans_type NOT IN (4, 15) GROUP BY loan_id
),
adj_conv AS (
    SELECT loan_id, SUM(COALESCE(amt_paid, 0)) - SUM(COALESCE(amt_charged, 0)) AS adj_net
    FROM adj WHERE trans_type IS NOT NULL AND trans_type NOT IN (91, 97, 34) GROUP BY loan_id
),
paid AS (
    SELECT COALESCE(b.loan_id, a.loan_id) AS loan_id, COALESCE(b.bank_net, 0) + COALESCE(a.adj_net, 0) AS paid
    FROM bank_tot b FULL JOIN adj_std a ON b.loan_id = a.loan_id
),
paid_conv AS (
    SELECT COALESCE(b.loan_id, a.loan_id) AS loan_id, COALESCE(b.bank_net, 0) + COALESCE(a.adj_net, 0) AS paid
    FROM bank_tot b FULL JOIN adj_conv a ON b.loan_id = a.loan_id
),
converted AS (
    SELECT DISTINCT loan_id FROM adjustments WHERE trans_type = 34 AND loan_id IS NOT NULL
),
ranked AS (
    SELECT l.*, p.as_of,
           CASE WHEN l.loan_date <= p.as_of THEN ROW_NUMBER() OVER (
               PARTITION BY l.business_id ORDER BY (l.loan_date <= p.as_of) DESC, l.loan_date DESC, l.loan_id DESC)
           END AS rnkactive
    FROM loans l, params p
    WHERE l.loan_id NOT IN (1, 34, 57, 312)
),
owed AS (
    SELECT *, CASE WHEN rnkactive = 1 THEN 0 ELSE amt_owed_fwded END AS forwarded_amt FROM ranked
),
owed2 AS (
    SELECT *, amt_owed + refinancing_fee + carried_over_bal + refinanced_interest - forwarded_amt AS owed_adj FROM owed
),
active AS (
    SELECT o.*, bt.first_bank_date,
           CASE WHEN regexp_matches(o.first_transaction, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$')
                THEN CAST(TRY_STRPTIME(substr(o.first_transaction, 1, 10), '%Y-%m-%d') AS DATE) END AS first_trans,
           COALESCE(p.paid, 0) AS paid_unrestated,
           CASE WHEN c.loan_id IS NOT NULL THEN pc.paid END AS paid_restated
    FROM owed2 o
    LEFT JOIN paid p ON o.loan_id = p.loan_id
    LEFT JOIN bank_tot bt ON o.loan_id = bt.loan_id
    LEFT JOIN converted c ON o.loan_id = c.loan_id
    LEFT JOIN paid_conv pc ON o.loan_id = pc.loan_id
    WHERE o.loan_date <= o.as_of AND o.daily_payment > 1 AND o.owed_adj - COALESCE(p.paid, 0) > 1
),
days AS (
    SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2010-12-20', DATE '2020-09-15', INTERVAL 1 DAY) t(d)
),
holidays AS (
    SELECT CASE WHEN isodow(d) = 6 THEN d - 1 WHEN isodow(d) = 7 THEN d + 1 ELSE d END AS h FROM days
    WHERE (month(d) = 1 AND day(d) = 1) OR (month(d) = 6 AND day(d) = 19 AND year(d) >= 2021)
       OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 11 AND day(d) = 11) OR (month(d) = 12 AND day(d) = 25)
    UNION ALL
    SELECT d FROM days
    WHERE isodow(d) = 1 AND ((month(d) = 1 AND (day(d) - 1) // 7 = 2) OR (month(d) = 2 AND (day(d) - 1) // 7 = 2)
       OR (month(d) = 9 AND (day(d) - 1) // 7 = 0) OR (month(d) = 10 AND (day(d) - 1) // 7 = 1)
       OR (month(d) = 5 AND month(d + 7) <> 5))
    UNION ALL
    SELECT d FROM days WHERE isodow(d) = 4 AND month(d) = 11 AND (day(d) - 1) // 7 = 3
),
business_days AS (
    SELECT d FROM days WHERE isodow(d) <= 5 AND d NOT IN (SELECT h FROM holidays)
),
prep AS (
    SELECT a.*, lower(payment_schedule) AS payment_type,
           COALESCE(lower(payment_schedule) = 'weekly', false) AS weekly,
           COALESCE(first_bank_date, first_trans) AS start_date,
           COALESCE(paid_restated, paid_unrestated) AS paid_final,
           owed_adj - paid_unrestated AS loan_balance
    FROM active a
),
dues AS (
    SELECT p.*,
           CASE WHEN weekly THEN NULL
                WHEN start_date > as_of OR start_date < DATE '2011-01-01' OR first_bank_date IS NULL THEN 0
                ELSE (SELECT count(*) FROM business_days b WHERE b.d BETWEEN p.start_date AND p.as_of) END AS days,
           CASE WHEN NOT weekly THEN NULL
                WHEN start_date > as_of OR start_date < DATE '2011-01-01' OR first_bank_date IS NULL THEN 0
                ELSE floor(date_diff('day', start_date, as_of) / 7) + 1 END AS weeks
    FROM prep p
),
expected AS (
    SELECT d.*,
           CASE WHEN loan_id = 27 THEN 50600 + 4500.0 * (CASE WHEN as_of < DATE '2020-07-15' THEN 0
                                                  ELSE floor(date_diff('day', DATE '2020-07-15', as_of) / 7) + 1 END)
                WHEN loan_id = 99 THEN 11715 + (days - 55) * 700.0
                WHEN loan_id = 56 THEN CASE WHEN days <= 103 THEN 200.0 * days ELSE 20600 + (days - 103) * 500.0 END
                WHEN weekly THEN CAST(daily_payment AS DOUBLE) * 5 * weeks
                ELSE CAST(daily_payment AS DOUBLE) * days END AS e0
    FROM dues d
),
arrears AS (
    SELECT e.*,
           CASE WHEN e0 > CAST(owed_adj AS DOUBLE) THEN CAST(owed_adj AS DOUBLE) ELSE e0 END AS expected_amount
    FROM expected e
),
arrears2 AS (
    SELECT a.*,
           greatest(COALESCE(expected_amount, CAST(owed_adj AS DOUBLE)) - CAST(paid_final AS DOUBLE), 0.0) AS amt_delinquent
    FROM arrears a
),
behind AS (
    SELECT a.*, amt_delinquent / CAST(daily_payment AS DOUBLE) AS delinquent_payments,
           isodow(as_of) - 1 AS w
    FROM arrears2 a
),
minutes AS (
    SELECT b.*, CAST(round_even(delinquent_payments * 1440, 0) AS BIGINT) AS m FROM behind b
),
cal AS (
    SELECT m2.*,
           CASE WHEN delinquent_payments IS NULL THEN NULL
                WHEN m = 1 THEN NULL
                WHEN delinquent_payments < 0.001 THEN 0.0
                WHEN delinquent_payments <= w + 1 THEN delinquent_payments
                ELSE (CASE WHEN m > 0 THEN m + 2880 * ceil((m - 1440.0 * w) / 7200.0) ELSE 0 END) / 1440.0
           END AS calendar_days
    FROM minutes m2
)
SELECT
    loan_id, business_id, loan_date, first_trans, first_bank_date, loan_amt, calcloan_term AS loan_term,
    amt_owed AS owed_amt, carried_over_bal AS carried_balance, refinancing_fee AS fee, forwarded_amt, owed_adj,
    paid_final AS paid_amt_to_date, loan_balance, daily_payment, CAST(days AS INTEGER) AS days,
    CAST(weeks AS INTEGER) AS weeks, expected_amount, amt_delinquent, calendar_days, delinquent_payments,
    payment_type,
    CASE WHEN calendar_days IS NULL OR calendar_days < -1 THEN NULL
         WHEN calendar_days < 4 THEN '0-3' WHEN calendar_days < 15 THEN '4-14' WHEN calendar_days < 30 THEN '15-29'
         WHEN calendar_days < 60 THEN '30-59' WHEN calendar_days < 90 THEN '60-89' WHEN calendar_days < 120 THEN '90-119'
         WHEN calendar_days < 150 THEN '120-149' WHEN calendar_days < 180 THEN '150-179' ELSE '180+' END AS bins_delinquency,
    CASE WHEN annual_revenue IS NULL THEN 'No Rev Info' WHEN annual_revenue < 120000 THEN '0-119K'
         WHEN annual_revenue < 175000 THEN '120-174K' WHEN annual_revenue < 200000 THEN '175-199K'
         WHEN annual_revenue < 500000 THEN '200-499K' WHEN annual_revenue < 1000000 THEN '500-999K'
         WHEN annual_revenue < 2000000 THEN '1-2M' WHEN annual_revenue < 5000000 THEN '2-5M'
         WHEN annual_revenue < 10000000 THEN '5-10M' ELSE '>=10M' END AS revenue_bins,
    CASE WHEN annual_revenue IS NULL THEN 'No Rev Info' WHEN annual_revenue < 175000 THEN '0-174K'
         WHEN annual_revenue < 200000 THEN '175-199K' ELSE '200K+' END AS revenue_bins2,
    CASE WHEN years_in_business IS NULL THEN 'No Info' WHEN years_in_business <= 0 THEN '0'
         WHEN years_in_business <= 9 THEN CAST(CAST(ceil(years_in_business) AS INTEGER) AS VARCHAR)
         WHEN years_in_business <= 49 THEN CAST(CAST(5 * ceil((years_in_business - 4) / 5) AS INTEGER) AS VARCHAR)
              || '-' || CAST(CAST(5 * ceil((years_in_business - 4) / 5) + 4 AS INTEGER) AS VARCHAR)
         WHEN years_in_business <= 99 THEN '50-99' ELSE '100+' END AS years_in_business_bins,
    CASE WHEN credit_score >= 400 AND credit_score < 900
         THEN CAST(400 + 50 * ((credit_score - 400) // 50) AS VARCHAR) || '-'
              || CAST(449 + 50 * ((credit_score - 400) // 50) AS VARCHAR) END AS credit_score_bins,
    CASE WHEN credit_score2 >= 400 AND credit_score2 < 900
         THEN CAST(400 + 50 * ((credit_score2 - 400) // 50) AS VARCHAR) || '-'
              || CAST(449 + 50 * ((credit_score2 - 400) // 50) AS VARCHAR) END AS credit_score2_bins,
    credit_score, credit_score2, years_in_business, annual_revenue AS revenue, app_type AS application_type,
    industry1, industry2, industry3, industry4, rep_type AS representative_type, as_of AS "date",
    CASE WHEN calcloan_term IS NULL THEN NULL
         WHEN calcloan_term - date_diff('day', loan_date, as_of) / 30.436875 >= 0
         THEN calcloan_term - date_diff('day', loan_date, as_of) / 30.436875
         ELSE (CASE WHEN (CAST(owed_adj AS DOUBLE) - CAST(paid_final AS DOUBLE)) / CAST(daily_payment AS DOUBLE) < 5
                    THEN (CAST(owed_adj AS DOUBLE) - CAST(paid_final AS DOUBLE)) / CAST(daily_payment AS DOUBLE)
                    ELSE floor((CAST(owed_adj AS DOUBLE) - CAST(paid_final AS DOUBLE)) / CAST(daily_payment AS DOUBLE) / 5) * 7
                         + ((CAST(owed_adj AS DOUBLE) - CAST(paid_final AS DOUBLE)) / CAST(daily_payment AS DOUBLE)
                            - 5 * floor((CAST(owed_adj AS DOUBLE) - CAST(paid_final AS DOUBLE)) / CAST(daily_payment AS DOUBLE) / 5))
               END) / 30 END AS remaining_term,
    CAST(COALESCE(days, weeks) AS DOUBLE) AS expected_payments,
    CAST(paid_final AS DOUBLE) / (CASE WHEN weekly THEN CAST(daily_payment AS DOUBLE) * 5 ELSE CAST(daily_payment AS DOUBLE) END)
        AS paid_payments
FROM cal
