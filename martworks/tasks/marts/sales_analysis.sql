-- The rows are those of the frame `sales_lines`, which the job offers by name.
DROP TABLE IF EXISTS sales_analysis;

CREATE TABLE sales_analysis USING parquet AS SELECT * FROM sales_lines;
