-- Distinct duration texts with their parts and both second counts.
with texts as (
  select total_course_duration as t from course_types
  union select class_duration from lessons
  union select delivery_time from ingredient_orders
  union select delivery_time from equipment_needs
  union select lead_time from equipment_moves
), p as (
  select t, regexp_extract(lower(trim(regexp_replace(t, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 1) as n_txt,
         regexp_extract(lower(trim(regexp_replace(t, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 2) as unit
  from texts
  where t is not null
), v as (
  select t, n_txt <> '' as parsed,
         case when n_txt = '' then null when unit = 'mons' then cast(n_txt as bigint)
              when unit = 'years' then 12 * cast(n_txt as bigint) else 0 end as months,
         case when n_txt = '' then null when unit = 'days' then cast(n_txt as bigint)
              when unit = 'weeks' then 7 * cast(n_txt as bigint) else 0 end as days,
         case when n_txt = '' then null when unit = 'minutes' then 60 * cast(n_txt as bigint)
              when unit = 'hours' then 3600 * cast(n_txt as bigint) else 0 end as seconds
  from p
)
select t as duration_text, parsed, cast(months as int) as months, cast(days as int) as days,
       cast(seconds as bigint) as seconds,
       cast((months // 12) * 31557600 + (months % 12) * 2592000 + days * 86400 + seconds as bigint)
         as epoch_seconds,
       cast((months * 30 + days) * 86400 + seconds as bigint) as compare_seconds
from v
