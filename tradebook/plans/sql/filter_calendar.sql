SELECT id,
       year(issue_date) = 2016 AS same_year,
       month(issue_date) >= 2 AS month_from,
       month(payment_date) <= 2 AS month_until
FROM invoices
