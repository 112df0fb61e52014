-- States the table for data in which no column is null throughout.
SELECT stored.* EXCLUDE (id) REPLACE (
    CASE WHEN list_count(silver.items) = len(silver.items) THEN coalesce(array_to_string([
        '- ' || coalesce(line.name, 'N/A') || ' (x' || coalesce(line.quantity, '1') || '): '
            || coalesce(line.total_price, 'N/A') || ' - ' || coalesce(line.category, 'N/A')
        FOR line IN silver.items
    ], chr(10)), '') ELSE 'Error al parsear' END AS items,
    CASE WHEN list_count(silver.taxes) = len(silver.taxes) THEN coalesce(array_to_string([
        '- ' || coalesce(tax.name, 'N/A') || ': ' || coalesce(tax.amount, 'N/A')
        FOR tax IN silver.taxes
    ], chr(10)), '') ELSE 'Error al parsear' END AS taxes
)
FROM stored JOIN silver USING (id)
