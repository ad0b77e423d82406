-- Course types ranked by enrolments.
with t as (
  select ct.type_id, ct.course_name,
         (select count(*) from courses c where c.type_id = ct.type_id) as courses,
         (select count(*) from enrolments e join courses c on c.course_id = e.course_id
          where c.type_id = ct.type_id) as enrolments,
         (select count(distinct e.client_id) from enrolments e join courses c on c.course_id = e.course_id
          where c.type_id = ct.type_id) as learners
  from course_types ct
)
select type_id, course_name, courses, enrolments, learners,
       cast(dense_rank() over (order by enrolments desc) as int) as popularity_rank
from t where courses > 0
