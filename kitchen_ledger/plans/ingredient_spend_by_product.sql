-- Spend per product name, case and spacing ignored.
select lower(trim(regexp_replace(product_name, '\s+', ' ', 'g'))) as product_key, count(*) as orders,
       cast(sum(product_quantity) as bigint) as quantity,
       cast(sum(product_quantity * average_purchase_price + cost_of_delivery) as decimal(38,2)) as spend
from ingredient_orders group by 1
