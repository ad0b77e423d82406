-- Enrolments with no document live at the end of the log.
with ev as (
  select distinct seq, op, payment_document_id, registration_id from payment_log
), w as (
  select *, row_number() over (partition by payment_document_id order by seq desc) as rn from ev
), live as (
  select registration_id from w where rn = 1 and op = 'INSERT'
)
select registration_id, course_id, client_id from enrolments e
where not exists (select 1 from live where live.registration_id = e.registration_id)
