WITH ${sold},
${drops}
SELECT *, (row_number() OVER by_loss)::INT AS drop_rank
FROM drops
WINDOW by_loss AS (PARTITION BY merchant_id, business_date ORDER BY lost_sales DESC, item_title, category_title)
