-- Pending orders per type and studio against stock and need.
select o.equipment_type, o.place_id, count(*) as orders, cast(sum(o.amount_of_equipment) as bigint) as ordered,
       cast(coalesce((select sum(s.amount_of_equipment) from equipment_moves s
                      where s.move_kind = 'stock' and s.equipment_type = o.equipment_type
                        and s.place_id = o.place_id), 0) as bigint) as stock,
       cast((select arg_min(n.amount_of_equipment, n.equipment_id) from equipment_needs n
             where n.equipment_type = o.equipment_type) as bigint) as need
from equipment_moves o where o.move_kind = 'order'
group by o.equipment_type, o.place_id
