WITH RECURSIVE papers AS (
    SELECT id, 'passport' AS paper, passport_series AS number, passport_id AS detail FROM persons
    UNION ALL
    SELECT id, 'licence', license_id, lower(trim(company_name)) FROM companies
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM papers a JOIN papers b USING (paper, number, detail)
    WHERE a.id IN (SELECT id FROM customers) AND b.id IN (SELECT id FROM customers)
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
), buyers AS (
    SELECT one AS customer_id, max(other) AS buyer FROM reached GROUP BY one
), worth AS (
    SELECT l.invoice_id, sum(l.quantity * e.product_price) AS v FROM deals l JOIN products_in_price_lists e ON e.id = l.product_in_price_id GROUP BY l.invoice_id
), bought AS (
    SELECT coalesce(b.buyer, i.customer_id) AS buyer, CAST(date_trunc('month', i.payment_date) AS DATE) AS month, w.v
    FROM invoices i LEFT JOIN buyers b USING (customer_id) LEFT JOIN worth w ON w.invoice_id = i.id
    WHERE i.invoice_status = 'active' AND i.payment_date < TIMESTAMP '2016-08-01' AND i.customer_id IN (SELECT id FROM customers)
), cohorts AS (
    SELECT buyer, min(month) AS cohort FROM bought GROUP BY buyer
), months AS (
    SELECT CAST(range AS DATE) AS month FROM range(TIMESTAMP '2010-01-01', TIMESTAMP '2016-08-01', INTERVAL 1 MONTH)
)
SELECT c.cohort, m.month, count(DISTINCT c.buyer) AS cohort_buyers, count(DISTINCT b.buyer) AS buyers, CAST(coalesce(sum(b.v), 0) AS DECIMAL(38, 4)) AS revenue
FROM cohorts c JOIN months m ON m.month >= c.cohort LEFT JOIN bought b ON b.buyer = c.buyer AND b.month = m.month
GROUP BY c.cohort, m.month
