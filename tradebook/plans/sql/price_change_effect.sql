WITH changes AS (
    SELECT id AS price_list_id, creation_date AS day,
           lag(id) OVER (PARTITION BY group_id ORDER BY creation_date, id) AS previous_list_id
    FROM price_lists
), reported AS (
    SELECT * FROM changes WHERE previous_list_id IS NOT NULL AND day + INTERVAL 6 MONTH <= DATE '2016-08-01'
), prices AS (
    SELECT price_list_id, product_id,
           CAST(CAST(sum(product_price) * 10000 AS HUGEINT) AS HUGEINT) AS total, count(*) AS n
    FROM products_in_price_lists GROUP BY ALL
), means AS (
    SELECT price_list_id, product_id,
           CAST((2 * total + n) // (2 * n) AS DECIMAL(38, 0)) * 0.0001 AS price
    FROM prices
), sold AS (
    SELECT e.price_list_id, e.product_id, i.issue_date, d.quantity
    FROM deals d
    JOIN products_in_price_lists e ON e.id = d.product_in_price_id
    JOIN invoices i ON i.id = d.invoice_id AND i.invoice_status = 'active'
), pairs AS (
    SELECT r.*, new.product_id, old.price AS old_price, new.price AS new_price
    FROM reported r
    JOIN means new ON new.price_list_id = r.price_list_id
    JOIN means old ON old.price_list_id = r.previous_list_id AND old.product_id = new.product_id
)
SELECT p.price_list_id, p.previous_list_id, p.product_id,
       CAST(p.old_price AS DECIMAL(14, 4)) AS old_price, CAST(p.new_price AS DECIMAL(14, 4)) AS new_price,
       CAST(coalesce((SELECT sum(s.quantity) FROM sold s
                      WHERE s.price_list_id = p.previous_list_id AND s.product_id = p.product_id
                        AND s.issue_date >= p.day - INTERVAL 6 MONTH AND s.issue_date < p.day), 0) AS BIGINT) AS units_before,
       CAST(coalesce((SELECT sum(s.quantity) FROM sold s
                      WHERE s.price_list_id = p.price_list_id AND s.product_id = p.product_id
                        AND s.issue_date >= p.day AND s.issue_date < p.day + INTERVAL 6 MONTH), 0) AS BIGINT) AS units_after
FROM pairs p
