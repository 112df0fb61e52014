SELECT stored.* EXCLUDE (id), month
FROM stored JOIN silver USING (id)
WHERE month IN ('2019-01', '2023-03', '2023-12') OR month BETWEEN '2024-01' AND '2024-09'
