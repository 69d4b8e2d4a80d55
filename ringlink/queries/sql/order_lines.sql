SELECT DISTINCT order_detail_no, order_no, item_amount, sale_price, sale_sum,
       nullif(regexp_replace(COLUMNS('device_no|goods_code|goods_name'), '^( *|999999)$', ''), ''),
       sale_price * sale_sum - item_amount AS line_discount
FROM order_details
