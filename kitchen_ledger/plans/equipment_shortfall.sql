-- Units still to buy per required equipment type, stock summed over studios.
with need as (
  select equipment_type, sum(amount_of_equipment) as need
  from equipment_needs group by equipment_type
), stock as (
  select equipment_type, sum(amount_of_equipment) as stock
  from equipment_moves where move_kind = 'stock' group by equipment_type
)
select n.equipment_type,
       cast(case when n.need - s.stock > 0 then n.need - s.stock else 0 end as bigint)
         as purchased_equipment
from need n join stock s on n.equipment_type = s.equipment_type
