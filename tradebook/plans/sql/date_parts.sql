SELECT id,
       CAST(year(issue_date) AS INTEGER) AS issue_year,
       CAST(month(issue_date) AS INTEGER) AS issue_month,
       CAST(year(payment_date) AS INTEGER) AS pay_year,
       CAST(month(payment_date) AS INTEGER) AS pay_month,
       CAST(8 AS INTEGER) AS now_month
FROM invoices
