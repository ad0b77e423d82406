-- Skill pairs with skill counts, type loads and the greatest load.
with skills as (
  select distinct personnel_id, t as type_id
  from (select personnel_id, unnest(skill_type_ids) as t from instructors) where t is not null
), tt as (
  select personnel_id, unnest(assigned_type_ids) as type_id from instructors
), load as (
  select type_id, count(*) as n from tt group by type_id
)
select s.personnel_id, s.type_id,
       count(*) over (partition by s.personnel_id) as skill_count,
       cast(coalesce(l.n, 0) as bigint) as current_masters,
       cast(coalesce((select max(n) from load), 1) as bigint) as max_masters
from skills s left join load l on l.type_id = s.type_id
