-- The attributes feed as it is.
SELECT * FROM customer_attributes
