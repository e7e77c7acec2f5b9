-- Every installed product, listed under its master.
SELECT * FROM product_info
