-- Top five co-taken types per type, by distinct learners.
with t as (
  select distinct e.client_id, c.type_id from enrolments e join courses c on c.course_id = e.course_id
), p as (
  select a.type_id, b.type_id as other_type_id, count(*) as learners
  from t a join t b on a.client_id = b.client_id and a.type_id <> b.type_id
  group by 1, 2
), r as (
  select *, row_number() over (partition by type_id order by learners desc, other_type_id) as rank from p
)
select type_id, cast(rank as int) as rank, other_type_id, learners from r where rank <= 5
