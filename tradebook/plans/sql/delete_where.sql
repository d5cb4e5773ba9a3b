SELECT * FROM persons WHERE NOT coalesce(edited < TIMESTAMP '2015-01-01 00:00:00', false)
