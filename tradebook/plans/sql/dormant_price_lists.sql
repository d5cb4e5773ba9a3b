WITH named AS (
    SELECT id, price_number, customer_id FROM invoices WHERE issue_date <= TIMESTAMP '2016-08-01 12:00:00'
)
SELECT pl.id AS price_list_id, pl.category,
       (SELECT count(DISTINCT e.product_id)
        FROM named n
        JOIN deals d ON d.invoice_id = n.id
        JOIN products_in_price_lists e ON e.id = d.product_in_price_id
        WHERE n.price_number = pl.id) AS products_sold,
       (SELECT count(DISTINCT n.customer_id) FROM named n WHERE n.price_number = pl.id) AS buyers
FROM price_lists pl
WHERE NOT EXISTS (
    SELECT 1 FROM invoices i
    WHERE i.price_number = pl.id
      AND i.issue_date > TIMESTAMP '2016-02-01 12:00:00' AND i.issue_date <= TIMESTAMP '2016-08-01 12:00:00')
