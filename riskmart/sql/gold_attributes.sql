-- Attributes without personal data; unknown occupation filled.
SELECT Customer_ID,
       CASE WHEN TRY_CAST(regexp_replace(Age, '_$', '') AS INTEGER) > 0
             AND TRY_CAST(regexp_replace(Age, '_$', '') AS INTEGER) <= 120
             AND regexp_matches(regexp_replace(Age, '_$', ''), '^\s*-?\d+\s*$')
            THEN TRY_CAST(regexp_replace(Age, '_$', '') AS INTEGER) END AS Age,
       coalesce(CASE WHEN Occupation <> '_______' THEN Occupation END, 'Unknown') AS Occupation,
       snapshot_date
FROM customer_attributes
