-- Three costliest order lines per lesson.
with r as (
  select class_id, product_id, product_name,
         cast(product_quantity * average_purchase_price + cost_of_delivery as decimal(38,2)) as line_cost,
         row_number() over (partition by class_id
                            order by product_quantity * average_purchase_price + cost_of_delivery desc,
                                     product_id) as rank
  from ingredient_orders
)
select class_id, cast(rank as int) as rank, product_id, product_name, line_cost from r where rank <= 3
