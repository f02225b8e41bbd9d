WITH RECURSIVE ${sold},
basket_items AS (SELECT DISTINCT merchant_id, order_id, item_title FROM sold WHERE item_title NOT IN ('', 'UNKNOWN')),
totals AS (SELECT merchant_id, count(DISTINCT order_id) AS baskets FROM basket_items GROUP BY ALL),
items AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_id, item_title) AS baskets_count
    FROM basket_items JOIN totals USING (merchant_id)
    QUALIFY baskets_count >= 5 AND 200 * baskets_count >= baskets
),
occurrences (merchant_id, order_id, baskets, titles, expected, baskets_count) AS (
    SELECT merchant_id, order_id, baskets, [item_title], baskets_count / baskets, baskets_count FROM items
    UNION ALL
    SELECT s.merchant_id, s.order_id, s.baskets, list_append(titles, item_title),
        expected * (i.baskets_count / s.baskets),
        count(*) OVER (PARTITION BY s.merchant_id, titles, item_title) AS together
    FROM occurrences s JOIN items i ON i.order_id = s.order_id AND item_title > titles[-1]
    WHERE len(titles) < 4
    QUALIFY together >= 5 AND 200 * together >= s.baskets
)
SELECT DISTINCT merchant_id, titles[1] AS item_1, titles[2] AS item_2, titles[3] AS item_3, titles[4] AS item_4,
    len(titles)::INT AS set_size, baskets_count, baskets_count / baskets AS support,
    baskets_count / baskets / expected AS lift
FROM occurrences
WHERE len(titles) > 1
