-- Opening stock units and value per studio.
with price as (
  select equipment_type, arg_min(average_rent_cost, equipment_id) as price
  from equipment_needs group by equipment_type
)
select m.place_id, cast(sum(m.amount_of_equipment) as bigint) as units,
       cast(coalesce(sum(m.amount_of_equipment * p.price), 0) as decimal(38,2)) as value,
       cast(coalesce(sum(case when p.price is null then m.amount_of_equipment end), 0) as bigint) as unpriced_units
from equipment_moves m left join price p on p.equipment_type = m.equipment_type
where m.move_kind = 'stock'
group by m.place_id
