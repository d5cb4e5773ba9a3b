SELECT DISTINCT * FROM (
    SELECT i.id AS invoice_id, CAST(NULL AS BIGINT) AS deal_id, 'list_not_in_groups' AS violation
    FROM invoices i
    LEFT JOIN price_lists pl ON pl.id = i.price_number
    WHERE pl.id IS NULL
       OR NOT EXISTS (SELECT 1 FROM customers_in_customers_group m
                      WHERE m.customer_id = i.customer_id AND m.group_id = pl.group_id)
    UNION ALL
    SELECT i.id, d.id, 'line_off_list'
    FROM deals d
    JOIN invoices i ON i.id = d.invoice_id
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    WHERE e.price_list_id IS DISTINCT FROM i.price_number
    UNION ALL
    SELECT i.id, d.id, 'over_stock'
    FROM deals d
    JOIN invoices i ON i.id = d.invoice_id
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    JOIN products p ON p.id = e.product_id
    WHERE i.invoice_status = 'active' AND i.payment_date IS NULL AND d.quantity > p.storage_quantity
)
