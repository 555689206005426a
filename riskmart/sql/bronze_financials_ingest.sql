-- The financials feed as it is.
SELECT * FROM customer_financials
