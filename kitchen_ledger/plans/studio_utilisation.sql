-- Courses, members and over-capacity courses per studio.
select s.place_id, s.capacity, count(c.course_id) as placed_courses,
       cast(coalesce(sum(c.number_of_members), 0) as bigint) as members,
       count(case when c.number_of_members > s.capacity then 1 end) as over_capacity_courses
from studios s left join courses c on c.place_id = s.place_id
group by s.place_id, s.capacity
