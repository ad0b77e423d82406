-- Types with courses and no instructor skilled in them.
select type_id, count(*) as courses from courses
where type_id not in (
  select t from (select unnest(skill_type_ids) as t from instructors) where t is not null)
group by type_id
