SELECT id,
       regexp_full_match(passport_series, '[0-9]{2} [0-9]{2}') AS series_ok,
       regexp_full_match(passport_id, '[0-9]{6}') AS number_ok,
       regexp_full_match(phone_number, '\+7\([0-9]{3}\)[0-9]{3}-[0-9]{2}-[0-9]{2}') AS phone_ok
FROM persons
