-- Certificates with no matching enrolment.
select certificate_id, client_id, course_id, course_end_date from certificates c
where not exists (select 1 from enrolments e where e.client_id = c.client_id and e.course_id = c.course_id)
