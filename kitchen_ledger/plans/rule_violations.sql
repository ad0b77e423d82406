-- Every broken column rule, one row per table, row key and rule.
select distinct * from (
select 'studios', cast(place_id as varchar), 'capacity:range' from studios where capacity < 3
union all
select 'studios', cast(place_id as varchar), 'rent_price:range' from studios where rent_price < 1
union all
select 'courses', cast(course_id as varchar), 'course_cost:range' from courses where course_cost < 1
union all
select 'courses', cast(course_id as varchar), 'number_of_classes_held:range' from courses where number_of_classes_held < 0
union all
select 'courses', cast(course_id as varchar), 'number_of_members:range' from courses where number_of_members < 0
union all
select 'lessons', cast(class_id as varchar), 'salary_rate:range' from lessons where salary_rate < 1
union all
select 'ingredient_orders', cast(product_id as varchar), 'product_quantity:range' from ingredient_orders where product_quantity < 0
union all
select 'ingredient_orders', cast(product_id as varchar), 'average_purchase_price:range' from ingredient_orders where average_purchase_price < 0
union all
select 'ingredient_orders', cast(product_id as varchar), 'cost_of_delivery:range' from ingredient_orders where cost_of_delivery < 0
union all
select 'equipment_needs', cast(equipment_id as varchar), 'amount_of_equipment:range' from equipment_needs where amount_of_equipment < 0
union all
select 'equipment_needs', cast(equipment_id as varchar), 'average_rent_cost:range' from equipment_needs where average_rent_cost < 1
union all
select 'equipment_needs', cast(equipment_id as varchar), 'delivery_cost:range' from equipment_needs where delivery_cost < 0
union all
select 'equipment_moves', cast(move_id as varchar), 'amount_of_equipment:range' from equipment_moves where amount_of_equipment < 0
union all
select 'course_types', cast(type_id as varchar), 'total_course_duration:duration' from (
  select type_id, total_course_duration, regexp_extract(lower(trim(regexp_replace(total_course_duration, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 1) as n, regexp_extract(lower(trim(regexp_replace(total_course_duration, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 2) as u from course_types
) where total_course_duration is not null and (n = '' or case u
    when 'minutes' then cast(n as bigint) * 60 when 'hours' then cast(n as bigint) * 3600
    when 'days' then cast(n as bigint) * 86400 when 'weeks' then cast(n as bigint) * 604800
    when 'mons' then cast(n as bigint) * 2592000 when 'years' then cast(n as bigint) * 31104000 end < 1800)
union all
select 'lessons', cast(class_id as varchar), 'class_duration:duration' from (
  select class_id, class_duration, regexp_extract(lower(trim(regexp_replace(class_duration, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 1) as n, regexp_extract(lower(trim(regexp_replace(class_duration, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 2) as u from lessons
) where class_duration is not null and (n = '' or case u
    when 'minutes' then cast(n as bigint) * 60 when 'hours' then cast(n as bigint) * 3600
    when 'days' then cast(n as bigint) * 86400 when 'weeks' then cast(n as bigint) * 604800
    when 'mons' then cast(n as bigint) * 2592000 when 'years' then cast(n as bigint) * 31104000 end < 1800)
union all
select 'ingredient_orders', cast(product_id as varchar), 'delivery_time:duration' from (
  select product_id, delivery_time, regexp_extract(lower(trim(regexp_replace(delivery_time, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 1) as n, regexp_extract(lower(trim(regexp_replace(delivery_time, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 2) as u from ingredient_orders
) where delivery_time is not null and (n = '' or case u
    when 'minutes' then cast(n as bigint) * 60 when 'hours' then cast(n as bigint) * 3600
    when 'days' then cast(n as bigint) * 86400 when 'weeks' then cast(n as bigint) * 604800
    when 'mons' then cast(n as bigint) * 2592000 when 'years' then cast(n as bigint) * 31104000 end < 0)
union all
select 'equipment_needs', cast(equipment_id as varchar), 'delivery_time:duration' from (
  select equipment_id, delivery_time, regexp_extract(lower(trim(regexp_replace(delivery_time, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 1) as n, regexp_extract(lower(trim(regexp_replace(delivery_time, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 2) as u from equipment_needs
) where delivery_time is not null and (n = '' or case u
    when 'minutes' then cast(n as bigint) * 60 when 'hours' then cast(n as bigint) * 3600
    when 'days' then cast(n as bigint) * 86400 when 'weeks' then cast(n as bigint) * 604800
    when 'mons' then cast(n as bigint) * 2592000 when 'years' then cast(n as bigint) * 31104000 end < 0)
union all
select 'equipment_moves', cast(move_id as varchar), 'lead_time:duration' from (
  select move_id, lead_time, regexp_extract(lower(trim(regexp_replace(lead_time, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 1) as n, regexp_extract(lower(trim(regexp_replace(lead_time, '\s+', ' ', 'g'))), '^([+-]?[0-9]+) (minutes|hours|days|weeks|mons|years)$', 2) as u from equipment_moves
) where lead_time is not null and (n = '' or case u
    when 'minutes' then cast(n as bigint) * 60 when 'hours' then cast(n as bigint) * 3600
    when 'days' then cast(n as bigint) * 86400 when 'weeks' then cast(n as bigint) * 604800
    when 'mons' then cast(n as bigint) * 2592000 when 'years' then cast(n as bigint) * 31104000 end < 0)
union all
select 'course_types', cast(type_id as varchar), 'course_name:length' from course_types where length(course_name) > 50
union all
select 'course_types', cast(type_id as varchar), 'course_definition:length' from course_types where length(course_definition) > 625
union all
select 'instructors', cast(personnel_id as varchar), 'passport_series:length' from instructors where length(passport_series) > 15
union all
select 'instructors', cast(personnel_id as varchar), 'passport_id:length' from instructors where length(passport_id) > 15
union all
select 'instructors', cast(personnel_id as varchar), 'surname:length' from instructors where length(surname) > 30
union all
select 'instructors', cast(personnel_id as varchar), 'name:length' from instructors where length(name) > 30
union all
select 'instructors', cast(personnel_id as varchar), 'middle_name:length' from instructors where length(middle_name) > 30
union all
select 'learners', cast(client_id as varchar), 'surname:length' from learners where length(surname) > 50
union all
select 'learners', cast(client_id as varchar), 'name:length' from learners where length(name) > 50
union all
select 'learners', cast(client_id as varchar), 'middle_name:length' from learners where length(middle_name) > 50
union all
select 'learners', cast(client_id as varchar), 'phone_number:length' from learners where length(phone_number) > 20
union all
select 'learners', cast(client_id as varchar), 'email:length' from learners where length(email) > 50
union all
select 'ingredient_orders', cast(product_id as varchar), 'product_name:length' from ingredient_orders where length(product_name) > 50
union all
select 'equipment_needs', cast(equipment_id as varchar), 'equipment_name:length' from equipment_needs where length(equipment_name) > 50
union all
select 'learners', cast(client_id as varchar), 'phone_number:format' from learners where not regexp_full_match(phone_number, '\+7[0-9]{10}')
union all
select 'learners', cast(client_id as varchar), 'email:format' from learners where not contains(email, '@')
union all
select 'instructors', cast(personnel_id as varchar), 'specialist_type:enum' from instructors where specialist_type not in ('Теория','Практика')
union all
select 'lessons', cast(class_id as varchar), 'class_type:enum' from lessons where class_type not in ('Теория','Практика')
union all
select 'studios', cast(place_id as varchar), 'status:enum' from studios where status not in ('Арендована','Свободна')
union all
select 'payment_log', cast(seq as varchar), 'op:enum' from payment_log where op not in ('INSERT','DELETE')
union all
select 'equipment_moves', cast(move_id as varchar), 'move_kind:enum' from equipment_moves where move_kind not in ('stock','receipt','order')
) v(table_name, row_key, rule)
