-- Stored member counts against live paid registrations per course.
with ev as (
  select distinct seq, op, payment_document_id, registration_id from payment_log
), w as (
  select *, row_number() over (partition by payment_document_id order by seq desc) as rn from ev
), paid as (
  select distinct registration_id from w where rn = 1 and op = 'INSERT'
), per_course as (
  select e.course_id, count(distinct e.registration_id) as n
  from enrolments e join paid p on p.registration_id = e.registration_id group by e.course_id
)
select c.course_id, c.number_of_members as stored_members,
       cast(coalesce(pc.n, 0) as bigint) as paid_registrations, s.capacity,
       cast(coalesce(pc.n, 0) - c.number_of_members as bigint) as drift,
       coalesce(pc.n, 0) > s.capacity as over_capacity
from courses c left join per_course pc on pc.course_id = c.course_id
left join studios s on s.place_id = c.place_id
