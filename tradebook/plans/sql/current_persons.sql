WITH p AS (
    SELECT * FROM persons WHERE passport_series IS NOT NULL AND passport_id IS NOT NULL
), ranked AS (
    SELECT passport_series, passport_id, id,
           row_number() OVER (PARTITION BY passport_series, passport_id
                              ORDER BY CASE WHEN edited IS NULL THEN 0 ELSE 1 END, edited DESC, id DESC NULLS LAST) AS rn
    FROM p
), counts AS (
    SELECT passport_series, passport_id, count(*) FILTER (WHERE edited IS NULL) AS current_count,
           count(*) AS versions, min(id) AS first_id
    FROM p GROUP BY passport_series, passport_id
)
SELECT r.passport_series, r.passport_id, r.id, c.current_count, c.versions, c.first_id
FROM ranked r
JOIN counts c ON c.passport_series = r.passport_series AND c.passport_id = r.passport_id
WHERE r.rn = 1
