-- Key values held by two or more rows.
select * from (
select 'course_types', 'primary', cast(type_id as varchar), count(*) from course_types where type_id is not null group by type_id
union all
select 'studios', 'primary', cast(place_id as varchar), count(*) from studios where place_id is not null group by place_id
union all
select 'instructors', 'primary', cast(personnel_id as varchar), count(*) from instructors where personnel_id is not null group by personnel_id
union all
select 'courses', 'primary', cast(course_id as varchar), count(*) from courses where course_id is not null group by course_id
union all
select 'lessons', 'primary', cast(class_id as varchar), count(*) from lessons where class_id is not null group by class_id
union all
select 'learners', 'primary', cast(client_id as varchar), count(*) from learners where client_id is not null group by client_id
union all
select 'enrolments', 'primary', cast(registration_id as varchar), count(*) from enrolments where registration_id is not null group by registration_id
union all
select 'payment_log', 'primary', cast(seq as varchar), count(*) from payment_log where seq is not null group by seq
union all
select 'certificates', 'primary', cast(certificate_id as varchar), count(*) from certificates where certificate_id is not null group by certificate_id
union all
select 'ingredient_orders', 'primary', cast(product_id as varchar), count(*) from ingredient_orders where product_id is not null group by product_id
union all
select 'equipment_needs', 'primary', cast(equipment_id as varchar), count(*) from equipment_needs where equipment_id is not null group by equipment_id
union all
select 'equipment_moves', 'primary', cast(move_id as varchar), count(*) from equipment_moves where move_id is not null group by move_id
union all
select 'course_types', 'unique:course_name', course_name, count(*) from course_types where course_name is not null group by course_name
union all
select 'instructors', 'unique:passport', passport_series || ' ' || passport_id, count(*) from instructors where passport_series is not null and passport_id is not null group by passport_series, passport_id
union all
select 'equipment_needs', 'unique:equipment_type', cast(equipment_type as varchar), count(*) from equipment_needs where equipment_type is not null group by equipment_type
union all
select 'equipment_needs', 'unique:equipment_name', equipment_name, count(*) from equipment_needs where equipment_name is not null group by equipment_name
) v(table_name, rule, key_value, n) where n > 1
