-- Hours and pay per instructor and month, rounded half up to six places.
with p as (
  select personnel_id, start_date_time, salary_rate, regexp_extract(lower(trim(regexp_replace(class_duration, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 1) as n_txt,
         regexp_extract(lower(trim(regexp_replace(class_duration, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 2) as unit
  from lessons
), s as (
  select personnel_id, cast(date_trunc('month', start_date_time) as date) as month, salary_rate,
         case when n_txt = '' then null
              when unit = 'minutes' then cast(n_txt as bigint) * 60
              when unit = 'hours' then cast(n_txt as bigint) * 3600
              when unit = 'days' then cast(n_txt as bigint) * 86400
              when unit = 'weeks' then cast(n_txt as bigint) * 604800
              when unit = 'years' then cast(n_txt as bigint) * 31557600
              when unit = 'mons' then (cast(n_txt as bigint) // 12) * 31557600
                                      + (cast(n_txt as bigint) % 12) * 2592000 end as secs
  from p
), g as (
  select personnel_id, month, count(*) as lessons, count(*) - count(secs) as unparsed_lessons,
         cast(coalesce(sum(secs), 0) as hugeint) * 1000000 as h, cast(coalesce(sum(salary_rate * secs), 0) * 100 as hugeint) * 10000 as p
  from s group by personnel_id, month
)
select personnel_id, month, lessons, unparsed_lessons,
       cast(cast((2 * h + 3600) // 7200 as decimal(38,6)) * 0.000001 as decimal(38,6)) as hours,
       cast(cast(sign(p) * ((2 * abs(p) + 3600) // 7200) as decimal(38,6)) * 0.000001 as decimal(38,6)) as pay
from g
