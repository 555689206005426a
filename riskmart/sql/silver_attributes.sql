-- Cleaned attributes: age in (0, 120] after removing one trailing underscore, shaped SSN.
SELECT Customer_ID, Name,
       CASE WHEN TRY_CAST(regexp_replace(Age, '_$', '') AS INTEGER) > 0
             AND TRY_CAST(regexp_replace(Age, '_$', '') AS INTEGER) <= 120
             AND regexp_matches(regexp_replace(Age, '_$', ''), '^\s*-?\d+\s*$')
            THEN TRY_CAST(regexp_replace(Age, '_$', '') AS INTEGER) END AS Age,
       CASE WHEN regexp_matches(SSN, '^\d{3}-\d{2}-\d{4}$') THEN SSN END AS SSN,
       CASE WHEN Occupation <> '_______' THEN Occupation END AS Occupation,
       snapshot_date
FROM customer_attributes
