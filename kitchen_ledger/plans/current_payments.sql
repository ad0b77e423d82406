-- Walk each document's events in seq order: an INSERT after a non-INSERT makes
-- it live; it stays live when its last event is an INSERT.
with ev as (
  select distinct seq, op, payment_document_id, registration_id from payment_log
), w as (
  select *, lag(op) over (partition by payment_document_id order by seq) as prev_op,
         last_value(op) over (partition by payment_document_id order by seq
                              rows between unbounded preceding and unbounded following) as last_op
  from ev
), making as (
  select payment_document_id, registration_id, seq,
         row_number() over (partition by payment_document_id order by seq desc) as rn
  from w
  where op = 'INSERT' and (prev_op is null or prev_op <> 'INSERT') and last_op = 'INSERT'
), live as (
  select payment_document_id, registration_id, seq as inserted_seq from making where rn = 1
)
select payment_document_id, registration_id, inserted_seq,
       count(*) over (partition by registration_id) > 1 as registration_repeated
from live
