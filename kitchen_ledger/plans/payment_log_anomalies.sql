-- Anomalies found by walking the log in seq order with windows.
with ev as (
  select seq, any_value(op) as op, any_value(payment_document_id) as doc,
         any_value(registration_id) as reg, any_value(logged_at) as logged_at,
         count(*) as copies
  from payment_log group by seq
), w as (
  select *,
         max(logged_at) over (order by seq rows between unbounded preceding and 1 preceding)
           as earlier_max,
         coalesce(lag(op) over (partition by doc order by seq) = 'INSERT', false) as live_before
  from ev
), d as (
  select *,
         case when op = 'INSERT' and not live_before then 1
              when op = 'DELETE' and live_before then -1 else 0 end as delta
  from w
), r as (
  select *,
         coalesce(sum(delta) over (partition by reg order by seq
                                   rows between unbounded preceding and 1 preceding), 0)
           as live
  from d
)
select seq, 'replay' as anomaly, copies as count from r where copies > 1
union all select seq, 'late', copies from r where logged_at < earlier_max
union all select seq, 'unknown_delete', copies from r where op = 'DELETE' and not live_before
union all select seq, 'second_document', copies from r where op = 'INSERT' and live > 0
union all select seq, 'duplicate_insert', copies from r where op = 'INSERT' and live_before
