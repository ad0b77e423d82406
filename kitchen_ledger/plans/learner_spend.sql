-- Paid registrations per learner and the fees of their courses.
with ev as (
  select distinct seq, op, payment_document_id, registration_id from payment_log
), w as (
  select *, row_number() over (partition by payment_document_id order by seq desc) as rn from ev
), paid as (
  select distinct registration_id from w where rn = 1 and op = 'INSERT'
)
select e.client_id, count(*) as paid_registrations,
       cast(coalesce(sum(c.course_cost), 0) as decimal(38,2)) as spend
from enrolments e
join paid p on p.registration_id = e.registration_id
left join courses c on c.course_id = e.course_id
group by e.client_id
