-- References that name no parent row.
select distinct * from (
select 'courses', 'type_id', cast(r.k as varchar), r.v from (select course_id as k, type_id as v from courses) r where r.v is not null and r.v not in (select type_id from course_types where type_id is not null)
union all
select 'instructors', 'skill_type_ids', cast(r.k as varchar), r.v from (select personnel_id as k, unnest(skill_type_ids) as v from instructors) r where r.v is not null and r.v not in (select type_id from course_types where type_id is not null)
union all
select 'instructors', 'assigned_type_ids', cast(r.k as varchar), r.v from (select personnel_id as k, unnest(assigned_type_ids) as v from instructors) r where r.v is not null and r.v not in (select type_id from course_types where type_id is not null)
union all
select 'courses', 'place_id', cast(r.k as varchar), r.v from (select course_id as k, place_id as v from courses) r where r.v is not null and r.v not in (select place_id from studios where place_id is not null)
union all
select 'equipment_moves', 'place_id', cast(r.k as varchar), r.v from (select move_id as k, place_id as v from equipment_moves) r where r.v is not null and r.v not in (select place_id from studios where place_id is not null)
union all
select 'lessons', 'course_id', cast(r.k as varchar), r.v from (select class_id as k, course_id as v from lessons) r where r.v is not null and r.v not in (select course_id from courses where course_id is not null)
union all
select 'enrolments', 'course_id', cast(r.k as varchar), r.v from (select registration_id as k, course_id as v from enrolments) r where r.v is not null and r.v not in (select course_id from courses where course_id is not null)
union all
select 'certificates', 'course_id', cast(r.k as varchar), r.v from (select certificate_id as k, course_id as v from certificates) r where r.v is not null and r.v not in (select course_id from courses where course_id is not null)
union all
select 'lessons', 'personnel_id', cast(r.k as varchar), r.v from (select class_id as k, personnel_id as v from lessons) r where r.v is not null and r.v not in (select personnel_id from instructors where personnel_id is not null)
union all
select 'enrolments', 'client_id', cast(r.k as varchar), r.v from (select registration_id as k, client_id as v from enrolments) r where r.v is not null and r.v not in (select client_id from learners where client_id is not null)
union all
select 'certificates', 'client_id', cast(r.k as varchar), r.v from (select certificate_id as k, client_id as v from certificates) r where r.v is not null and r.v not in (select client_id from learners where client_id is not null)
union all
select 'ingredient_orders', 'class_id', cast(r.k as varchar), r.v from (select product_id as k, class_id as v from ingredient_orders) r where r.v is not null and r.v not in (select class_id from lessons where class_id is not null)
union all
select 'equipment_needs', 'class_id', cast(r.k as varchar), r.v from (select equipment_id as k, class_id as v from equipment_needs) r where r.v is not null and r.v not in (select class_id from lessons where class_id is not null)
union all
select 'equipment_moves', 'class_id', cast(r.k as varchar), r.v from (select move_id as k, class_id as v from equipment_moves) r where r.v is not null and r.v not in (select class_id from lessons where class_id is not null)
union all
select 'payment_log', 'registration_id', cast(r.k as varchar), r.v from (select seq as k, registration_id as v from payment_log) r where r.v is not null and r.v not in (select registration_id from enrolments where registration_id is not null)
) v(table_name, column_name, row_key, missing_value)
