-- Candidates with own score and the running score in place_id order.
with price as (
  select equipment_type, arg_min(average_rent_cost, equipment_id) as price
  from equipment_needs group by equipment_type
), own as (
  select s.place_id,
         coalesce(sum(p.price), 0) - any_value(s.rent_price) as own_score,
         bool_or(p.price is null) as unpriced
  from studios s
  join equipment_moves m on m.place_id = s.place_id and m.move_kind = 'stock'
  left join price p on p.equipment_type = m.equipment_type
  group by s.place_id
), cand as (
  select c.course_id, s.place_id
  from courses c, studios s
  where c.place_id is null
    and (s.status <> 'Арендована' or s.rental_end_date < c.course_start_date)
    and s.capacity >= c.number_of_members
)
select cand.course_id, cand.place_id, cast(own.own_score as decimal(38,2)) as own_score, own.unpriced,
       case when bool_or(own.unpriced) over w then null
            else cast(sum(own.own_score) over w as decimal(38,2)) end as running_score
from cand join own on own.place_id = cand.place_id
window w as (partition by cand.course_id order by cand.place_id
             rows between unbounded preceding and current row)
