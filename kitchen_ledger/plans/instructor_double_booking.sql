-- Overlapping lesson pairs of one instructor, by a plain self-join.
with p as (
  select class_id, personnel_id, start_date_time, regexp_extract(lower(trim(regexp_replace(class_duration, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 1) as n_txt,
         regexp_extract(lower(trim(regexp_replace(class_duration, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 2) as unit
  from lessons
), iv as (
  select class_id, personnel_id, epoch_us(start_date_time) as s,
         epoch_us(start_date_time) + least(case when n_txt = '' then null
              when unit = 'minutes' then cast(n_txt as bigint) * 60
              when unit = 'hours' then cast(n_txt as bigint) * 3600
              when unit = 'days' then cast(n_txt as bigint) * 86400
              when unit = 'weeks' then cast(n_txt as bigint) * 604800
              when unit = 'years' then cast(n_txt as bigint) * 31557600
              when unit = 'mons' then (cast(n_txt as bigint) // 12) * 31557600
                                      + (cast(n_txt as bigint) % 12) * 2592000 end, 68719476736) * 1000000 as e
  from p where n_txt <> ''
)
select a.personnel_id, a.class_id as class_id_a, b.class_id as class_id_b,
       cast((least(a.e, b.e) - greatest(a.s, b.s)) // 1000000 as bigint) as overlap_seconds
from iv a join iv b on a.personnel_id = b.personnel_id and a.class_id < b.class_id
where a.s < b.e and b.s < a.e and a.e > a.s and b.e > b.s
