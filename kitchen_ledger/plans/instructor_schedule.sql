-- Timetable pairs x the instructor's lessons x namesake learners.
with pairs as (
  select personnel_id, surname, name, middle_name, unnest(assigned_type_ids) as type_id
  from instructors
)
select p.surname, p.name, p.middle_name, t.course_name, l.class_type, l.start_date_time
from pairs p
join course_types t on t.type_id = p.type_id
join lessons l on l.personnel_id = p.personnel_id
join learners c on c.surname = p.surname and c.name = p.name and c.middle_name = p.middle_name
