-- Unplaced courses against every stocked studio, filtered by availability.
select c.course_id, s.place_id
from courses c, studios s
where c.place_id is null
  and (s.status <> 'Арендована' or s.rental_end_date < c.course_start_date)
  and s.capacity >= c.number_of_members
  and exists (select 1 from equipment_moves m where m.move_kind = 'stock' and m.place_id = s.place_id)
