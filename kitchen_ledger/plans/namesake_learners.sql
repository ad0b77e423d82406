-- Trimmed full names held by several learners.
with l as (
  select trim(surname) as surname, trim(name) as name, trim(middle_name) as middle_name, count(*) as learners
  from learners group by 1, 2, 3 having count(*) >= 2
)
select l.*, (select count(*) from instructors i where trim(i.surname) = l.surname
             and trim(i.name) = l.name and trim(i.middle_name) = l.middle_name) as instructors
from l
