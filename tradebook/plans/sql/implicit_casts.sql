SELECT id, license_id,
       CASE WHEN regexp_full_match(trim(license_id, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(license_id, ' ') AS DECIMAL(20, 0)) END AS license_number
FROM companies
