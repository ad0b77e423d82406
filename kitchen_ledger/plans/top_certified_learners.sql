-- Learners whose certificate count equals the greatest count.
with counts as (
  select c.client_id, count(*) as n
  from certificates c
  where exists (select 1 from learners l where l.client_id = c.client_id)
  group by c.client_id
)
select l.client_id, l.surname, l.name, l.middle_name, counts.n as finished_course_amount
from counts join learners l on l.client_id = counts.client_id
where counts.n = (select max(n) from counts)
