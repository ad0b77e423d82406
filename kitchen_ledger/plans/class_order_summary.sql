-- Per lesson with requirements: distinct ordered types and sum(A) * sum(R).
with req as (
  select class_id, sum(average_rent_cost) as r from equipment_needs group by class_id
), ord as (
  select class_id, count(distinct equipment_type) as types, sum(amount_of_equipment) as a
  from equipment_moves where move_kind = 'order' group by class_id
)
select req.class_id,
       cast(coalesce(ord.types, 0) as bigint) as number_of_different_types,
       cast(coalesce(ord.a, 0) * req.r as decimal(38,2)) as total_cost
from req left join ord on req.class_id = ord.class_id
