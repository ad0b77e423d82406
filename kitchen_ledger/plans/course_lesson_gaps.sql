-- Previous lesson of the course and seconds since its start.
select class_id, course_id,
       lag(class_id) over w as prev_class_id,
       (epoch_us(start_date_time) - epoch_us(lag(start_date_time) over w)) // 1000000 as gap_seconds
from lessons
window w as (partition by course_id order by start_date_time, class_id)
