-- Distinct typed clickstream rows of the landed months (landing time ignored).
SELECT DISTINCT fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14,
       fe_15, fe_16, fe_17, fe_18, fe_19, fe_20, Customer_ID, snapshot_date
FROM clickstream
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
