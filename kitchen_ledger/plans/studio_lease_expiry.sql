-- Courses starting after their studio's lease ended.
select c.course_id, c.place_id, s.rental_end_date, c.course_start_date,
       cast(c.course_start_date - s.rental_end_date as int) as days_late
from courses c join studios s on s.place_id = c.place_id
where s.rental_end_date < c.course_start_date
