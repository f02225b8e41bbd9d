WITH ${orders},
${days},
${hours},
${peaks}
SELECT *, peak_sales / day_sales AS peak_share, 2 * peak_sales > day_sales AS is_concentrated
FROM peaks
