SELECT call_id, product_name, answered AS category, vote IS NOT NULL AS accepted FROM calls
