-- Silver and gold attributes.
silver_attr AS (
  SELECT Customer_ID, Name,
         CASE WHEN regexp_matches(regexp_replace(Age, '_$', ''), '^\s*-?\d+\s*$') AND TRY_CAST(regexp_replace(Age, '_$', '') AS INTEGER) > 0
               AND TRY_CAST(regexp_replace(Age, '_$', '') AS INTEGER) <= 120 THEN TRY_CAST(regexp_replace(Age, '_$', '') AS INTEGER) END AS Age,
         CASE WHEN regexp_matches(SSN, '^\d{3}-\d{2}-\d{4}$') THEN SSN END AS SSN,
         CASE WHEN Occupation <> '_______' THEN Occupation END AS Occupation,
         snapshot_date, Age AS raw_Age, SSN AS raw_SSN, Occupation AS raw_Occupation
  FROM customer_attributes
),
gold_attr AS (
  SELECT Customer_ID, Age, coalesce(Occupation, 'Unknown') AS Occupation, snapshot_date FROM silver_attr
)
