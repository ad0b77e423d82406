with gone_courses as (
    select course_id from courses
    where course_start_date < date '2024-01-01'
      and course_id not in (select course_id from lessons where start_date_time >= timestamp '2024-01-01')),
c as (select * from courses where course_id in (select course_id from gone_courses)),
l as (select * from lessons where course_id in (select course_id from gone_courses)),
e as (select * from enrolments where course_id in (select course_id from gone_courses)),
cert as (select * from certificates where course_id in (select course_id from gone_courses)),
orders as (select * from ingredient_orders where class_id in (select class_id from l)),
needs as (select * from equipment_needs where class_id in (select class_id from l)),
moves as (select * from equipment_moves where class_id in (select class_id from l)),
pay as (select * from payment_log where registration_id in (select registration_id from e)),
i as (select * from instructors where personnel_id in (select personnel_id from l)),
people as (select * from learners where client_id in (select client_id from e union select client_id from cert)),
places as (select * from studios where place_id in (select place_id from c union select place_id from moves)),
types as (
    select * from course_types where type_id in (
        select type_id from c union select unnest(skill_type_ids) from i union select unnest(assigned_type_ids) from i)),
counts as (
    select 'courses' as t, (select count(*) from courses) as n, (select count(*) from c) as moved, 0 as copied
    union all select 'lessons', (select count(*) from lessons), (select count(*) from l), 0
    union all select 'enrolments', (select count(*) from enrolments), (select count(*) from e), 0
    union all select 'certificates', (select count(*) from certificates), (select count(*) from cert), 0
    union all select 'ingredient_orders', (select count(*) from ingredient_orders), (select count(*) from orders), 0
    union all select 'equipment_needs', (select count(*) from equipment_needs), (select count(*) from needs), 0
    union all select 'equipment_moves', (select count(*) from equipment_moves), (select count(*) from moves), 0
    union all select 'payment_log', (select count(*) from payment_log), (select count(*) from pay), 0
    union all select 'instructors', (select count(*) from instructors), 0, (select count(*) from i)
    union all select 'learners', (select count(*) from learners), 0, (select count(*) from people)
    union all select 'studios', (select count(*) from studios), 0, (select count(*) from places)
    union all select 'course_types', (select count(*) from course_types), 0, (select count(*) from types))
select t as table_name, n - moved as live_rows, moved as moved_rows, copied as copied_rows from counts
