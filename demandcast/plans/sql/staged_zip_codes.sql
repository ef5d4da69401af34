-- The census, unchanged.
SELECT * FROM zip_census
