-- Products and the value of their stock, for every category.
DROP TABLE IF EXISTS category_stock;

CREATE TABLE category_stock USING parquet AS
SELECT c.category_id, c.name, coalesce(p.products, 0L) AS products, p.stock_value
FROM own_categories c
LEFT JOIN (
    SELECT category_id, count(*) AS products, CAST(sum(price * stock_quantity) AS DECIMAL(31, 2)) AS stock_value
    FROM own_products
    GROUP BY category_id
) p ON c.category_id = p.category_id;
