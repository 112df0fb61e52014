WITH monthly AS (
    SELECT category, supermarket, product_name, month, date_trunc('month', day) AS start,
        quantile_disc(unit_price, 0.5)::DOUBLE AS price
    FROM shop_prices JOIN valid_categories ON label = category
    WHERE stage = 'silver'
    GROUP BY ALL
), links AS (
    SELECT category, this.month, count(*) AS matched_pairs,
        geomean(this.price / earlier.price) AS link
    FROM monthly AS this JOIN monthly AS earlier USING (category, supermarket, product_name)
    WHERE earlier.start = this.start - INTERVAL 1 MONTH
    GROUP BY 1, 2
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY month) AS price_index FROM links
