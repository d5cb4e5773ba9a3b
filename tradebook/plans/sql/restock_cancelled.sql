WITH returned AS (
    SELECT e.product_id, sum(d.quantity) AS returned
    FROM deals d
    JOIN invoices i ON d.invoice_id = i.id AND i.invoice_status = 'cancelled'
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    GROUP BY e.product_id
)
SELECT p.id AS product_id, CAST(r.returned AS BIGINT) AS returned,
       CAST(p.storage_quantity + r.returned AS BIGINT) AS storage_after
FROM products p
JOIN returned r ON r.product_id = p.id
