-- Course profit in plain join form: product rows are joined unaggregated, so
-- pay and equipment are counted once per product row.  Values are kept in
-- 1/3600 units and rounded half up to six places at the end.
with dur as (
  select class_id, course_id, salary_rate,
         regexp_extract(lower(trim(regexp_replace(class_duration, '\s+', ' ', 'g'))),
                        '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 1) as n_txt,
         regexp_extract(lower(trim(regexp_replace(class_duration, '\s+', ' ', 'g'))),
                        '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 2) as unit
  from lessons
), secs as (
  select class_id, course_id, salary_rate,
         case when n_txt = '' then null
              when unit = 'minutes' then cast(n_txt as bigint) * 60
              when unit = 'hours' then cast(n_txt as bigint) * 3600
              when unit = 'days' then cast(n_txt as bigint) * 86400
              when unit = 'weeks' then cast(n_txt as bigint) * 604800
              when unit = 'years' then cast(n_txt as bigint) * 31557600
              when unit = 'mons' then (cast(n_txt as bigint) // 12) * 31557600
                                      + (cast(n_txt as bigint) % 12) * 2592000
         end as s
  from dur
), equip as (
  select n.class_id,
         sum(o.amount_of_equipment) * sum(n.average_rent_cost) + sum(n.delivery_cost) as eq
  from equipment_needs n
  join (select * from equipment_moves where move_kind = 'order') o on o.class_id = n.class_id
  group by n.class_id
), lines as (
  select s.course_id,
         coalesce(s.salary_rate * s.s, 0)
           + 3600 * coalesce(e.eq, 0)
           + 3600 * coalesce(p.product_quantity * p.average_purchase_price + p.cost_of_delivery, 0)
           as c
  from secs s
  left join ingredient_orders p on p.class_id = s.class_id
  left join equip e on e.class_id = s.class_id
), per_course as (
  select course_id, sum(c) as c from lines group by course_id
), placed as (
  select c.course_id, c.course_cost, c.number_of_members, st.rent_price
  from courses c join studios st on st.place_id = c.place_id
), scaled as (
  select p.course_id,
         case when pc.course_id is null then 0
              else cast(((p.course_cost * p.number_of_members - p.rent_price) * 3600 - pc.c) * 100
                        as hugeint) * 25 end as a
  from placed p left join per_course pc on pc.course_id = p.course_id
)
select course_id,
       cast(cast(sign(a) * ((2 * abs(a) + 9) // 18) as decimal(38,6)) * 0.000001 as decimal(38,6))
         as profit
from scaled
union all
select null::bigint, 0::decimal(38,6)
where exists (
  select 1 from courses c join lessons l on l.course_id = c.course_id
  where c.place_id is null or c.place_id not in (select place_id from studios)
)
