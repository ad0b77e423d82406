-- Enrolments by year, month and type with subtotals.
with r as (
  select cast(year(c.course_start_date) as int) as year, cast(month(c.course_start_date) as int) as month, c.type_id
  from enrolments e join courses c on c.course_id = e.course_id
)
select 'type' as level, year, month, type_id, count(*) as enrolments from r group by year, month, type_id
union all select 'month', year, month, null, count(*) from r group by year, month
union all select 'year', year, null, null, count(*) from r group by year
union all select 'all', null, null, null, count(*) from r
