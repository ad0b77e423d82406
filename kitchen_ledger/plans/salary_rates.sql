-- Rate records derived from lessons; conflicting rates give null.
select transaction_id,
       case when count(distinct salary_rate) = 1 then min(salary_rate) end as salary_rate,
       count(distinct salary_rate) as n_rates, count(*) as lessons
from lessons group by transaction_id
