-- Opening stock plus receipt totals; new keys keep their greatest receipt id.
with stock as (
  select move_id, equipment_type, place_id, amount_of_equipment from equipment_moves
  where move_kind = 'stock'
), rec as (
  select equipment_type, place_id, sum(amount_of_equipment) as got, max(move_id) as last_id
  from (select distinct move_id, equipment_type, place_id, amount_of_equipment
        from equipment_moves where move_kind = 'receipt')
  group by equipment_type, place_id
)
select s.move_id as available_equipment_id, s.equipment_type, s.place_id,
       cast(s.amount_of_equipment + coalesce(r.got, 0) as bigint) as amount_of_equipment
from stock s left join rec r on r.equipment_type = s.equipment_type and r.place_id = s.place_id
union all
select r.last_id, r.equipment_type, r.place_id, cast(r.got as bigint)
from rec r
where not exists (select 1 from stock s where s.equipment_type = r.equipment_type and s.place_id = r.place_id)
