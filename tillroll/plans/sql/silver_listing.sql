SELECT stored.* EXCLUDE (id) REPLACE (silver.items AS items, silver.taxes AS taxes)
FROM stored JOIN silver USING (id)
