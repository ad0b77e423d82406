-- Lessons whose instructor lacks the course's type.
select l.class_id, l.personnel_id, c.type_id
from lessons l join courses c on c.course_id = l.course_id
join instructors i on i.personnel_id = l.personnel_id
where not coalesce(list_contains(i.skill_type_ids, c.type_id), false)
